WITH m AS (
  SELECT "partition", "offset", try(decode(value)) AS s FROM tick_messages),
t AS (
  SELECT "partition", "offset",
    CASE WHEN coalesce(try(json_valid(s)), false) AND try(json_type(s)) = 'OBJECT'
              AND try(json_type(s, '$.time')) IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(s, '$.time') AS BIGINT) END AS time
  FROM m),
v AS (
  SELECT "partition", time,
    max(time) OVER (PARTITION BY "partition" ORDER BY "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM t WHERE time IS NOT NULL)
SELECT "partition" AS partition, count(*) AS n_messages,
  count(*) FILTER (WHERE time < prev) AS n_late,
  coalesce(max(prev - time) FILTER (WHERE time < prev), 0) AS max_lateness_ms
FROM v GROUP BY "partition"
