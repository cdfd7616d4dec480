WITH t AS (SELECT stock_code, (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) AS trade_date, CASE WHEN askVol IS NULL THEN NULL WHEN len(askVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(askVol) < len(askVol) THEN NULL ELSE CAST(list_sum(askVol) AS BIGINT) END AS a, CASE WHEN bidVol IS NULL THEN NULL WHEN len(bidVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(bidVol) < len(bidVol) THEN NULL ELSE CAST(list_sum(bidVol) AS BIGINT) END AS b, (askPrice[1] * bidVol[1] + bidPrice[1] * askVol[1]) / NULLIF(askVol[1] + bidVol[1], 0) AS mp
           FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0),
o AS (SELECT *, (a - b) / NULLIF(a + b, 0) AS obi FROM t)
SELECT stock_code, trade_date, count(*) AS n_ticks, count(obi) AS n_obi, avg(obi) AS avg_obi,
  min(obi) AS min_obi, max(obi) AS max_obi, avg(mp) AS avg_micro_price
FROM o GROUP BY stock_code, trade_date
