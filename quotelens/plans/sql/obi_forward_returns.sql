WITH v AS (SELECT stock_code, (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) AS trade_date, time, _id, lastPrice, CASE WHEN askVol IS NULL THEN NULL WHEN len(askVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(askVol) < len(askVol) THEN NULL ELSE CAST(list_sum(askVol) AS BIGINT) END AS a, CASE WHEN bidVol IS NULL THEN NULL WHEN len(bidVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(bidVol) < len(bidVol) THEN NULL ELSE CAST(list_sum(bidVol) AS BIGINT) END AS b
           FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0),
q AS (SELECT stock_code, trade_date, time + 60000 AS target, lastPrice, (a - b) / NULLIF(a + b, 0) AS obi FROM v),
c AS (SELECT stock_code, trade_date, time, arg_min(lastPrice, _id) AS fwd FROM v GROUP BY 1, 2, 3),
j AS (SELECT q.*, c.fwd FROM q ASOF JOIN c
        ON q.stock_code = c.stock_code AND q.trade_date = c.trade_date AND c.time >= q.target
      WHERE q.obi IS NOT NULL)
SELECT CAST(least(floor((obi + 1) * 5), 9) AS INTEGER) AS bucket, count(*) AS n,
  avg(fwd / lastPrice - 1) AS avg_ret, avg(obi) AS avg_obi
FROM j GROUP BY 1
