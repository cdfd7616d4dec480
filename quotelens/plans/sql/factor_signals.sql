WITH t AS (SELECT _id, stock_code, time, CASE WHEN askVol IS NULL THEN NULL WHEN len(askVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(askVol) < len(askVol) THEN NULL ELSE CAST(list_sum(askVol) AS BIGINT) END AS a, CASE WHEN bidVol IS NULL THEN NULL WHEN len(bidVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(bidVol) < len(bidVol) THEN NULL ELSE CAST(list_sum(bidVol) AS BIGINT) END AS b FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0),
o AS (SELECT _id, stock_code, time, (a - b) / NULLIF(a + b, 0) AS OBI FROM t)
SELECT _id, stock_code, time, OBI,
  CASE WHEN OBI < -0.3 THEN 'BUY' WHEN OBI > 0.3 THEN 'SELL' ELSE 'HOLD' END AS signal
FROM o
