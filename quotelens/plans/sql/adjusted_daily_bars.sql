WITH a AS (SELECT DISTINCT ON (stock_code, ex_time) stock_code, ex_time, ratio FROM corporate_actions),
t AS (SELECT *, (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) AS trade_date FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0),
d AS (SELECT stock_code, trade_date,
        arg_min(lastPrice, struct_pack(t := time, i := _id)) AS open, max(lastPrice) AS high,
        min(lastPrice) AS low, arg_max(lastPrice, struct_pack(t := time, i := _id)) AS close,
        (CAST(trade_date - DATE '1970-01-01' AS BIGINT) * 86400000 - 28800000) AS d0
      FROM t GROUP BY stock_code, trade_date),
f AS (SELECT d.*,
        coalesce((SELECT product(ratio) FROM a WHERE a.stock_code = d.stock_code AND a.ex_time <= d.d0), 1e0) AS back_factor,
        coalesce((SELECT product(ratio) FROM a WHERE a.stock_code = d.stock_code AND a.ex_time > d.d0), 1e0) AS fwd_factor
      FROM d)
SELECT stock_code, trade_date, back_factor, open * back_factor AS open_back, high * back_factor AS high_back,
  low * back_factor AS low_back, close * back_factor AS close_back, close / fwd_factor AS close_fwd
FROM f
