WITH x AS (SELECT DISTINCT ON (stock_code, ex_time) stock_code, ex_time, ratio FROM corporate_actions),
t AS (SELECT stock_code, time, _id, time - ((time % 60000) + 60000) % 60000 AS minute,
        lastPrice * coalesce((SELECT product(ratio) FROM x WHERE x.stock_code = q.stock_code AND x.ex_time <= q.time), 1e0) AS price
      FROM quote_ticks q WHERE isfinite(lastPrice) AND lastPrice > 0),
l AS (SELECT stock_code, minute, arg_max(price, (time, _id)) AS price FROM t GROUP BY ALL),
m AS (SELECT DISTINCT sector, stock_code FROM sector_members),
g AS (SELECT sector, minute, count(*) AS n_traded FROM l JOIN m USING (stock_code) GROUP BY ALL),
e AS (SELECT g.sector, g.minute, g.n_traded, m.stock_code FROM g JOIN m USING (sector)),
p AS (SELECT e.*, l.price, l.price / lag(l.price) OVER (PARTITION BY e.sector, e.stock_code ORDER BY e.minute) AS change
      FROM e ASOF JOIN l ON e.stock_code = l.stock_code AND e.minute >= l.minute),
s AS (SELECT sector, minute, n_traded, count(*) AS n_priced, coalesce(avg(change), 1) AS step FROM p GROUP BY ALL)
SELECT sector, make_timestamp(minute * 1000) AS minute_start, 1000 * product(step) OVER (PARTITION BY sector ORDER BY minute) AS index_level, n_priced, n_traded
FROM s
