SELECT stock_code, count(*) AS n_rows,
  count(DISTINCT (time, lastPrice, open, high, low, lastClose, amount, volume, pvolume, stockStatus, openInt,
    lastSettlementPrice, askPrice, bidPrice, askVol, bidVol, settlementPrice, transactionNum)) AS n_distinct,
  count(*) - count(DISTINCT (time, lastPrice, open, high, low, lastClose, amount, volume, pvolume, stockStatus,
    openInt, lastSettlementPrice, askPrice, bidPrice, askVol, bidVol, settlementPrice, transactionNum)) AS n_extra
FROM quote_ticks GROUP BY stock_code
