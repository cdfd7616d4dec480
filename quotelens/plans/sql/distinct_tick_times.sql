SELECT DISTINCT time FROM quote_ticks WHERE time IS NOT NULL
