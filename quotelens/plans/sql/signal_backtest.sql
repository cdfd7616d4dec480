WITH s AS (
  SELECT _id, stock_code, time, lastPrice,
    CASE WHEN len(askVol) = list_count(askVol) THEN coalesce(list_sum(askVol), 0) END AS a,
    CASE WHEN len(bidVol) = list_count(bidVol) THEN coalesce(list_sum(bidVol), 0) END AS b
  FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0),
e AS (SELECT *, (a - b) / NULLIF(a + b, 0) < -0.3 AS buy FROM s WHERE abs((a - b) / NULLIF(a + b, 0)) > 0.3),
x AS (SELECT DISTINCT ON (stock_code, ex_time) stock_code, ex_time, ratio FROM corporate_actions),
p AS (SELECT *, lastPrice * coalesce((SELECT product(ratio) FROM x WHERE x.stock_code = e.stock_code AND x.ex_time <= e.time), 1e0) AS price,
        lag(buy) OVER (PARTITION BY stock_code ORDER BY time, _id) AS before FROM e),
r AS (SELECT *, lead(_id) OVER w AS sell_id, lead(time) OVER w AS sell_time, lead(price) OVER w AS sell_price
      FROM p WHERE before IS NULL OR before <> buy WINDOW w AS (PARTITION BY stock_code ORDER BY time, _id))
SELECT stock_code, _id AS buy_id, time AS buy_time, price AS buy_price, sell_id, sell_time, sell_price, sell_price / price - 1 AS ret
FROM r WHERE buy
