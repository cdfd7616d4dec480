SELECT * FROM quote_ticks
WHERE time IN (SELECT time FROM quote_ticks WHERE stock_code = '607100.SH')
