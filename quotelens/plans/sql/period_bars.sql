WITH t AS (SELECT *, time - (time % 60000) AS bar_ms, (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) AS trade_date FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0),
b AS (SELECT stock_code, trade_date, bar_ms,
        arg_min(lastPrice, struct_pack(t := time, i := _id)) AS open, max(lastPrice) AS high,
        min(lastPrice) AS low, arg_max(lastPrice, struct_pack(t := time, i := _id)) AS close,
        max(volume) AS vmax, max(amount) AS amax, count(*) AS ticks
      FROM t GROUP BY 1, 2, 3)
SELECT stock_code, make_timestamp(bar_ms * 1000) AS bar_start, open, high, low, close,
  vmax - coalesce(max(vmax) OVER w, 0) AS volume, amax - coalesce(max(amax) OVER w, 0) AS amount, ticks
FROM b
WINDOW w AS (PARTITION BY stock_code, trade_date ORDER BY bar_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
