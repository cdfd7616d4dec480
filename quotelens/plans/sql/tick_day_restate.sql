WITH u AS (SELECT *, true AS is_new FROM tick_landing UNION ALL BY NAME SELECT * EXCLUDE (_id), false AS is_new FROM quote_ticks),
c AS (SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS n_old, bool_or(is_new) AS downloaded FROM u GROUP BY ALL)
SELECT stock_code, DATE '1970-01-01' + ((time + 28800000) // 86400000)::INT AS trade_date, sum(n_old) AS n_before,
  count(*) FILTER (downloaded) AS n_after, count(*) FILTER (downloaded AND n_old > 0) AS n_kept,
  count(*) FILTER (downloaded AND n_old = 0) AS n_added, count(*) FILTER (NOT downloaded) AS n_dropped
FROM c GROUP BY ALL HAVING bool_or(downloaded)
