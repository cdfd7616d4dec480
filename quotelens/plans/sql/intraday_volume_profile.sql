WITH t AS (SELECT stock_code, time, _id, volume, (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) AS trade_date,
             CAST(floor(((time + 28800000) % 86400000) / 1800000) AS INTEGER) * 30 AS slot_min
           FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0 AND volume IS NOT NULL),
d AS (SELECT *, volume - coalesce(lag(volume) OVER (PARTITION BY stock_code, trade_date ORDER BY time, _id), 0) AS traded FROM t)
SELECT stock_code, printf('%02d:%02d', slot_min // 60, slot_min % 60) AS slot,
  CAST(sum(traded) AS BIGINT) AS volume, count(*) AS n_ticks
FROM d GROUP BY 1, 2
