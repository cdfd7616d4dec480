-- Tick messages decoded with each field's own JSON type, as in tick_payload_decode.sql.
WITH m AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS s FROM tick_messages),
o AS (
  SELECT "partition", "offset", "timestamp", s,
    coalesce(try(json_valid(s)), false) AND coalesce(try(json_type(s)) = 'OBJECT', false) AS ok
  FROM m),
d AS (
  SELECT "partition" AS partition, "offset" AS offset, "timestamp" AS ts,
  CASE WHEN ok AND json_type(s, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(s, '$.time') AS BIGINT) END AS time,
  CASE WHEN ok AND json_type(s, '$.lastPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(s, '$.lastPrice') AS DOUBLE) END AS lastPrice,
  CASE WHEN ok AND json_type(s, '$.stock_code') = 'VARCHAR' THEN json_extract_string(s, '$.stock_code') END AS stock_code
FROM o),
t AS (SELECT DISTINCT stock_code, time, time - (time + 28800000) % 86400000 AS day FROM d
      WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0 AND time IS NOT NULL AND stock_code IS NOT NULL),
x AS (SELECT stock_code, time, s.ends + day AS ends, lead(time) OVER (PARTITION BY stock_code, day, s.starts ORDER BY time) AS next
      FROM t JOIN (VALUES (34200000, 41400000), (46800000, 54000000)) s(starts, ends) ON time >= day + s.starts AND time < day + s.ends)
SELECT stock_code, time AS silent_since, time + 1800000 AS alert_time, next AS resumed_at
FROM x WHERE coalesce(next, least(ends, (SELECT max(time) FROM t))) - time >= 1800000
