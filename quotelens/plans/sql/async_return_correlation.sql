WITH p AS (SELECT stock_code, time, arg_max(lastPrice, _id) AS price, floor((time + 28800000) / 86400000) AS day
           FROM quote_ticks WHERE lastPrice > 0 AND isfinite(lastPrice) GROUP BY stock_code, time),
r AS (SELECT * FROM (SELECT stock_code, day, time AS t, lag(time) OVER w AS s, ln(price / lag(price) OVER w) AS ret
                     FROM p WINDOW w AS (PARTITION BY stock_code, day ORDER BY time)) WHERE s IS NOT NULL),
q AS (SELECT stock_code, sum(ret * ret) AS squares FROM r GROUP BY stock_code),
c AS (SELECT a.stock_code AS stock_a, b.stock_code AS stock_b, count(*) AS n_overlaps, sum(a.ret * b.ret) AS covariance
      FROM r a JOIN r b ON a.day = b.day AND a.stock_code < b.stock_code AND a.s < b.t AND b.s < a.t GROUP BY ALL)
SELECT stock_a, stock_b, n_overlaps, covariance / nullif(sqrt(x.squares * y.squares), 0) AS correlation
FROM c JOIN q x ON x.stock_code = stock_a JOIN q y ON y.stock_code = stock_b
