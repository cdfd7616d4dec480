WITH t AS (
  SELECT stock_code, time, _id, askPrice[1] AS a, bidPrice[1] AS b, askVol[1] AS qa, bidVol[1] AS qb, floor((time + 28800000) / 86400000) AS day
  FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0),
v AS (SELECT *, (a + b) / 2 AS mid FROM t WHERE a IS NOT NULL AND NOT isnan(a) AND b IS NOT NULL AND NOT isnan(b) AND qa IS NOT NULL AND qb IS NOT NULL),
p AS (SELECT *, lag(a) OVER w AS a0, lag(b) OVER w AS b0, lag(qa) OVER w AS qa0, lag(qb) OVER w AS qb0, lag(mid) OVER w AS mid0,
        row_number() OVER w AS i
      FROM v WINDOW w AS (PARTITION BY stock_code, day ORDER BY time, _id)),
m AS (SELECT stock_code, day, time - time % 60000 AS minute,
        CAST(sum(CASE WHEN b > b0 THEN qb WHEN b < b0 THEN -qb0 ELSE qb - qb0 END - CASE WHEN a < a0 THEN qa WHEN a > a0 THEN -qa0 ELSE qa - qa0 END) AS DOUBLE) AS x,
        arg_max(mid, i) - arg_min(mid0, i) AS y
      FROM p WHERE a0 IS NOT NULL GROUP BY ALL)
SELECT stock_code, DATE '1970-01-01' + CAST(day AS INTEGER) AS trade_date, count(*) AS n_minutes,
  CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS impact,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN covar_pop(x, y) ** 2 / (var_pop(x) * var_pop(y)) END AS r_squared
FROM m GROUP BY stock_code, day
