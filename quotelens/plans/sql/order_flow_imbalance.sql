WITH t AS (
  SELECT stock_code, time, _id, askPrice[1] AS a, bidPrice[1] AS b, askVol[1] AS qa, bidVol[1] AS qb,
    floor((time + 28800000) / 86400000) AS day
  FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0),
v AS (SELECT * FROM t WHERE a IS NOT NULL AND NOT isnan(a) AND b IS NOT NULL AND NOT isnan(b) AND qa IS NOT NULL AND qb IS NOT NULL),
p AS (SELECT *, lag(a) OVER w AS a0, lag(b) OVER w AS b0, lag(qa) OVER w AS qa0, lag(qb) OVER w AS qb0
      FROM v WINDOW w AS (PARTITION BY stock_code, day ORDER BY time, _id, a, b, qa, qb)),
f AS (SELECT stock_code, time,
        CASE WHEN b > b0 THEN qb WHEN b < b0 THEN -qb0 ELSE qb - qb0 END
        - CASE WHEN a < a0 THEN qa WHEN a > a0 THEN -qa0 ELSE qa - qa0 END AS flow
      FROM p WHERE a0 IS NOT NULL)
SELECT stock_code, epoch_ms(time - time % 60000) AS minute_start, count(*) AS n_flows, CAST(sum(flow) AS BIGINT) AS ofi
FROM f GROUP BY 1, 2
