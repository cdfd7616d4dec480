WITH t AS (SELECT *, (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) AS trade_date, (lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0) AS ok FROM quote_ticks)
SELECT stock_code, trade_date, count(*) AS n_rows, count(*) FILTER (WHERE ok) AS n_valid,
  arg_min(lastPrice, struct_pack(t := time, i := _id)) FILTER (WHERE ok) AS open_price,
  max(lastPrice) FILTER (WHERE ok) AS high_price,
  min(lastPrice) FILTER (WHERE ok) AS low_price,
  arg_max(lastPrice, struct_pack(t := time, i := _id)) FILTER (WHERE ok) AS close_price,
  arg_max_null(lastClose, struct_pack(t := time, i := _id)) FILTER (WHERE ok) AS last_close,
  max(volume) AS day_volume, max(amount) AS day_amount,
  max(amount) / NULLIF(max(volume), 0) AS vwap
FROM t GROUP BY stock_code, trade_date
