SELECT stock_code, time, lastPrice, volume FROM quote_ticks
WHERE stock_code IN ('607100.SH', '004001.SZ', '689999.SH')
  AND (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) BETWEEN DATE '2025-03-10' AND DATE '2025-03-14'
