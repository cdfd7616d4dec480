WITH a AS (SELECT DISTINCT ON (stock_code, ex_time) stock_code, ex_time, ratio FROM corporate_actions),
f AS (SELECT t._id, t.stock_code, t.time, t.lastPrice,
        coalesce((SELECT product(ratio) FROM a WHERE a.stock_code = t.stock_code AND a.ex_time <= t.time), 1e0) AS back_factor,
        coalesce((SELECT product(ratio) FROM a WHERE a.stock_code = t.stock_code AND a.ex_time > t.time), 1e0) AS fwd_factor
      FROM quote_ticks t)
SELECT _id, stock_code, time, back_factor, fwd_factor, lastPrice * back_factor AS lastPrice_back,
  lastPrice / fwd_factor AS lastPrice_fwd
FROM f
