WITH t AS (SELECT *, time - (time % 60000) AS bar_ms, (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) AS trade_date FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0),
b AS (SELECT stock_code, trade_date, bar_ms,
        arg_min(lastPrice, struct_pack(t := time, i := _id)) AS open, max(lastPrice) AS high,
        min(lastPrice) AS low, arg_max(lastPrice, struct_pack(t := time, i := _id)) AS close,
        max(volume) AS vmax, max(amount) AS amax, count(*) AS ticks
      FROM t GROUP BY 1, 2, 3),
bars AS (SELECT stock_code, trade_date, bar_ms, open, high, low, close,
  vmax - coalesce(max(vmax) OVER w, 0) AS volume, amax - coalesce(max(amax) OVER w, 0) AS amount, ticks
  FROM b WINDOW w AS (PARTITION BY stock_code, trade_date ORDER BY bar_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
span AS (SELECT stock_code, trade_date, min(bar_ms) AS lo, max(bar_ms) AS hi FROM bars GROUP BY 1, 2),
grid AS (SELECT stock_code, trade_date, unnest(range(lo, hi + 60000, 60000)) AS bar_ms FROM span),
j AS (SELECT g.stock_code, g.trade_date, g.bar_ms, b.open, b.high, b.low, b.close, b.volume, b.amount, b.ticks,
        last_value(b.close IGNORE NULLS) OVER (PARTITION BY g.stock_code, g.trade_date ORDER BY g.bar_ms
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_close
      FROM grid g LEFT JOIN bars b ON g.stock_code = b.stock_code AND g.bar_ms = b.bar_ms)
SELECT stock_code, make_timestamp(bar_ms * 1000) AS bar_start,
  coalesce(open, prev_close) AS open, coalesce(high, prev_close) AS high, coalesce(low, prev_close) AS low,
  coalesce(close, prev_close) AS close,
  CASE WHEN ticks IS NULL THEN CAST(0 AS BIGINT) ELSE volume END AS volume,
  CASE WHEN ticks IS NULL THEN 0e0 ELSE amount END AS amount,
  coalesce(ticks, 0) AS ticks, ticks IS NULL AS filled
FROM j
