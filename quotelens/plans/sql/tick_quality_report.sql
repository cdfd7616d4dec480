WITH t AS (SELECT *, (DATE '1970-01-01' + CAST(floor((time + 28800000) / 86400000) AS INTEGER)) AS trade_date, CASE WHEN askVol IS NULL THEN NULL WHEN len(askVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(askVol) < len(askVol) THEN NULL ELSE CAST(list_sum(askVol) AS BIGINT) END AS a, CASE WHEN bidVol IS NULL THEN NULL WHEN len(bidVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(bidVol) < len(bidVol) THEN NULL ELSE CAST(list_sum(bidVol) AS BIGINT) END AS b FROM quote_ticks)
SELECT stock_code, trade_date, count(*) AS n_rows,
  count(*) FILTER (WHERE NOT coalesce(lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0, false)) AS n_bad_price,
  count(*) FILTER (WHERE askPrice IS NULL OR bidPrice IS NULL OR askVol IS NULL OR bidVol IS NULL
    OR list_count(askPrice) < len(askPrice) OR list_count(bidPrice) < len(bidPrice)
    OR list_count(askVol) < len(askVol) OR list_count(bidVol) < len(bidVol)) AS n_null_ladder,
  count(*) FILTER (WHERE (askVol IS NOT NULL AND len(askVol) = 0) OR (bidVol IS NOT NULL AND len(bidVol) = 0)) AS n_empty_side,
  count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL AND a + b = 0) AS n_zero_book,
  count(*) FILTER (WHERE askPrice[1] > 0 AND bidPrice[1] > 0 AND askPrice[1] <= bidPrice[1]) AS n_crossed
FROM t GROUP BY stock_code, trade_date
