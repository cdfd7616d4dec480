WITH m AS (SELECT DISTINCT sector, stock_code FROM sector_members),
t AS (SELECT stock_code, (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) AS trade_date, CASE WHEN askVol IS NULL THEN NULL WHEN len(askVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(askVol) < len(askVol) THEN NULL ELSE CAST(list_sum(askVol) AS BIGINT) END AS a, CASE WHEN bidVol IS NULL THEN NULL WHEN len(bidVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(bidVol) < len(bidVol) THEN NULL ELSE CAST(list_sum(bidVol) AS BIGINT) END AS b FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0),
o AS (SELECT stock_code, trade_date, (a - b) / NULLIF(a + b, 0) AS obi FROM t)
SELECT m.sector, o.trade_date, count(*) AS n_ticks, count(DISTINCT o.stock_code) AS n_symbols, avg(o.obi) AS avg_obi
FROM o JOIN m ON o.stock_code = m.stock_code GROUP BY m.sector, o.trade_date
