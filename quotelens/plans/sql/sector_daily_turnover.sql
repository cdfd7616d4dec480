WITH m AS (SELECT DISTINCT sector, stock_code FROM sector_members),
d AS (SELECT stock_code, (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) AS trade_date, max(amount) AS day_amount, max(volume) AS day_volume
      FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0 GROUP BY 1, 2)
SELECT m.sector, d.trade_date, sum(d.day_amount) AS turnover, CAST(sum(d.day_volume) AS BIGINT) AS volume,
  count(*) AS n_symbols
FROM d JOIN m ON d.stock_code = m.stock_code GROUP BY m.sector, d.trade_date
