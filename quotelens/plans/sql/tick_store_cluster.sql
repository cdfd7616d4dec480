SELECT *, DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER) AS trade_date FROM quote_ticks
