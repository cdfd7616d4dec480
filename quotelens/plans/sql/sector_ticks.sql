SELECT * FROM quote_ticks
WHERE stock_code IN (SELECT stock_code FROM sector_members WHERE sector = '沪深A股')
