WITH s AS (SELECT stock_code, count(*) AS n_rows, count(DISTINCT (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER))) AS n_days FROM quote_ticks GROUP BY stock_code)
SELECT stock_code, n_rows, n_days, n_rows / (SELECT count(*) FROM quote_ticks) AS share,
  CAST(row_number() OVER (ORDER BY n_rows DESC, stock_code ASC) AS INTEGER) AS rank
FROM s
