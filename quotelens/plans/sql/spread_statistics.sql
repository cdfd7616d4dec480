WITH t AS (SELECT stock_code, (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) AS trade_date, askPrice[1] AS ap, bidPrice[1] AS bp
           FROM quote_ticks WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0 AND askPrice[1] > 0 AND bidPrice[1] > 0)
SELECT stock_code, trade_date, count(*) AS n, avg(ap - bp) AS avg_spread,
  avg((ap - bp) / ((ap + bp) / 2e0)) AS avg_rel_spread, max(ap - bp) AS max_spread
FROM t GROUP BY stock_code, trade_date
