SELECT _id, (askPrice[1] * bidVol[1] + bidPrice[1] * askVol[1]) / NULLIF(askVol[1] + bidVol[1], 0) AS MicroPrice FROM quote_ticks
