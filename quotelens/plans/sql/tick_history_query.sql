-- The registered history query: main-board sector symbols, trade dates 2025-03-03 to 2025-03-25,
-- prices adjusted backward, one-minute bars with gaps filled, the latest 1000 bars per symbol.
WITH a AS (SELECT DISTINCT ON (stock_code, ex_time) stock_code, ex_time, ratio FROM corporate_actions),
members AS (SELECT DISTINCT stock_code FROM sector_members WHERE sector = '沪深A股'),
t0 AS (
  SELECT *, (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) AS trade_date
  FROM quote_ticks
  WHERE stock_code IN (SELECT stock_code FROM members)),
t AS (
  SELECT t0.*, t0.lastPrice * coalesce((SELECT product(ratio) FROM a
      WHERE a.stock_code = t0.stock_code AND a.ex_time <= t0.time), 1e0) AS adj_price
  FROM t0
  WHERE trade_date BETWEEN DATE '2025-03-03' AND DATE '2025-03-25'
    AND lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0),
b AS (
  SELECT stock_code, trade_date, time - (time % 60000) AS bar_ms,
    arg_min(adj_price, struct_pack(t := time, i := _id)) AS open, max(adj_price) AS high,
    min(adj_price) AS low, arg_max(adj_price, struct_pack(t := time, i := _id)) AS close,
    max(volume) AS vmax, count(*) AS ticks
  FROM t GROUP BY stock_code, trade_date, time - (time % 60000)),
bars AS (
  SELECT stock_code, trade_date, bar_ms, open, high, low, close,
    vmax - coalesce(max(vmax) OVER (PARTITION BY stock_code, trade_date ORDER BY bar_ms
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS volume
  FROM b),
span AS (SELECT stock_code, trade_date, min(bar_ms) AS lo, max(bar_ms) AS hi FROM bars GROUP BY 1, 2),
grid AS (SELECT stock_code, trade_date, unnest(range(lo, hi + 60000, 60000)) AS bar_ms FROM span),
j AS (
  SELECT g.stock_code, g.bar_ms, b.open, b.high, b.low, b.close, b.volume,
    last_value(b.close IGNORE NULLS) OVER (PARTITION BY g.stock_code, g.trade_date ORDER BY g.bar_ms
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_close
  FROM grid g LEFT JOIN bars b ON g.stock_code = b.stock_code AND g.bar_ms = b.bar_ms),
filled AS (
  SELECT stock_code, bar_ms AS time, coalesce(open, prev_close) AS open, coalesce(high, prev_close) AS high,
    coalesce(low, prev_close) AS low, coalesce(close, prev_close) AS close,
    CASE WHEN open IS NULL THEN CAST(0 AS BIGINT) ELSE volume END AS volume,
    row_number() OVER (PARTITION BY stock_code ORDER BY bar_ms DESC) AS n
  FROM j)
SELECT stock_code, time, open, high, low, close, volume FROM filled WHERE n <= 1000
