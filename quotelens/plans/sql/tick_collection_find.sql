SELECT * FROM quote_ticks WHERE stock_code = '607100.SH' AND stockStatus = 3
