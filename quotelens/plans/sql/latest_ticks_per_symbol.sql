SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY stock_code ORDER BY time DESC, _id DESC) AS INTEGER) AS rank
  FROM quote_ticks) WHERE rank <= 100
