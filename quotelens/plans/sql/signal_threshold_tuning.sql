WITH s AS (
  SELECT _id, stock_code, time, lastPrice,
    CASE WHEN len(askVol) = list_count(askVol) THEN coalesce(list_sum(askVol), 0) END AS a,
    CASE WHEN len(bidVol) = list_count(bidVol) THEN coalesce(list_sum(bidVol), 0) END AS b
  FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0),
c AS (SELECT buy_below, sell_above FROM unnest([-0.5e0, -0.4e0, -0.3e0, -0.2e0, -0.1e0]) u(buy_below), unnest([0.1e0, 0.2e0, 0.3e0, 0.4e0, 0.5e0]) v(sell_above)),
x AS (SELECT DISTINCT ON (stock_code, ex_time) stock_code, ex_time, ratio FROM corporate_actions),
o AS (SELECT *, (a - b) / NULLIF(a + b, 0) AS obi,
        lastPrice * coalesce((SELECT product(ratio) FROM x WHERE x.stock_code = s.stock_code AND x.ex_time <= s.time), 1e0) AS price FROM s),
e AS (SELECT *, obi < buy_below AS buy FROM o JOIN c ON obi < buy_below OR obi > sell_above),
p AS (SELECT *, lag(buy) OVER (PARTITION BY buy_below, sell_above, stock_code ORDER BY time, _id) AS before FROM e),
r AS (SELECT *, lead(time) OVER w AS sell_time, lead(price) OVER w / price - 1 AS ret
      FROM p WHERE before IS NULL OR before <> buy WINDOW w AS (PARTITION BY buy_below, sell_above, stock_code ORDER BY time, _id)),
t AS (SELECT buy_below, sell_above, ret, DATE '1970-01-01' + ((time + 28800000) // 86400000)::INT AS bought,
        DATE '1970-01-01' + ((sell_time + 28800000) // 86400000)::INT AS sold FROM r WHERE buy),
d AS (SELECT DISTINCT DATE '1970-01-01' + ((time + 28800000) // 86400000)::INT AS trade_date FROM s),
h AS (SELECT trade_date, buy_below, sell_above, count(*) AS n_past, avg(ret) AS past_ret FROM d JOIN t ON sold < trade_date GROUP BY ALL),
k AS (SELECT DISTINCT ON (trade_date) * FROM (SELECT *, max(past_ret) OVER (PARTITION BY trade_date) AS best FROM h)
      WHERE past_ret >= best - 1e-9 ORDER BY trade_date, buy_below, sell_above)
SELECT d.trade_date::DATE AS trade_date, k.buy_below, k.sell_above, coalesce(any_value(n_past), 0) AS n_past, any_value(past_ret) AS past_ret,
  count(t.bought) AS n_positions, avg(t.ret) AS ret
FROM d LEFT JOIN k USING (trade_date)
LEFT JOIN t ON t.bought = d.trade_date AND t.buy_below = k.buy_below AND t.sell_above = k.sell_above
GROUP BY d.trade_date, k.buy_below, k.sell_above
