-- Tick messages decoded with each field's own JSON type, as in tick_payload_decode.sql.
WITH m AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS s FROM tick_messages),
o AS (
  SELECT "partition", "offset", "timestamp", s,
    coalesce(try(json_valid(s)), false) AND coalesce(try(json_type(s)) = 'OBJECT', false) AS ok
  FROM m),
d AS (
  SELECT "partition" AS partition, "offset" AS offset, "timestamp" AS ts,
  CASE WHEN ok AND json_type(s, '$._id') = 'VARCHAR' THEN json_extract_string(s, '$._id') END AS _id,
  CASE WHEN ok AND json_type(s, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(s, '$.time') AS BIGINT) END AS time,
  CASE WHEN ok AND json_type(s, '$.lastPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(s, '$.lastPrice') AS DOUBLE) END AS lastPrice,
  CASE WHEN ok AND json_type(s, '$.open') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(s, '$.open') AS DOUBLE) END AS open,
  CASE WHEN ok AND json_type(s, '$.high') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(s, '$.high') AS DOUBLE) END AS high,
  CASE WHEN ok AND json_type(s, '$.low') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(s, '$.low') AS DOUBLE) END AS low,
  CASE WHEN ok AND json_type(s, '$.lastClose') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(s, '$.lastClose') AS DOUBLE) END AS lastClose,
  CASE WHEN ok AND json_type(s, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(s, '$.amount') AS DOUBLE) END AS amount,
  CASE WHEN ok AND json_type(s, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(s, '$.volume') AS BIGINT) END AS volume,
  CASE WHEN ok AND json_type(s, '$.pvolume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(s, '$.pvolume') AS BIGINT) END AS pvolume,
  CASE WHEN ok AND json_type(s, '$.stockStatus') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(s, '$.stockStatus') AS INTEGER) END AS stockStatus,
  CASE WHEN ok AND json_type(s, '$.openInt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(s, '$.openInt') AS BIGINT) END AS openInt,
  CASE WHEN ok AND json_type(s, '$.lastSettlementPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(s, '$.lastSettlementPrice') AS DOUBLE) END AS lastSettlementPrice,
  CASE WHEN ok AND json_type(s, '$.askPrice') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(s, '$.askPrice[*]'), lambda e: json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), true)
         THEN list_transform(json_extract(s, '$.askPrice[*]'), lambda e: CAST(json_extract_string(e, '$') AS DOUBLE)) END AS askPrice,
  CASE WHEN ok AND json_type(s, '$.bidPrice') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(s, '$.bidPrice[*]'), lambda e: json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), true)
         THEN list_transform(json_extract(s, '$.bidPrice[*]'), lambda e: CAST(json_extract_string(e, '$') AS DOUBLE)) END AS bidPrice,
  CASE WHEN ok AND json_type(s, '$.askVol') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(s, '$.askVol[*]'), lambda e: json_type(e) = 'NULL' OR (json_type(e) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$') AS BIGINT) IS NOT NULL))), true)
         THEN list_transform(json_extract(s, '$.askVol[*]'), lambda e: TRY_CAST(json_extract_string(e, '$') AS BIGINT)) END AS askVol,
  CASE WHEN ok AND json_type(s, '$.bidVol') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(s, '$.bidVol[*]'), lambda e: json_type(e) = 'NULL' OR (json_type(e) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$') AS BIGINT) IS NOT NULL))), true)
         THEN list_transform(json_extract(s, '$.bidVol[*]'), lambda e: TRY_CAST(json_extract_string(e, '$') AS BIGINT)) END AS bidVol,
  CASE WHEN ok AND json_type(s, '$.settlementPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(s, '$.settlementPrice') AS DOUBLE) END AS settlementPrice,
  CASE WHEN ok AND json_type(s, '$.transactionNum') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(s, '$.transactionNum') AS BIGINT) END AS transactionNum,
  CASE WHEN ok AND json_type(s, '$.stock_code') = 'VARCHAR' THEN json_extract_string(s, '$.stock_code') END AS stock_code
FROM o),
f AS (SELECT stock_code, time - (time % 60000) AS minute_ms, CASE WHEN askVol IS NULL THEN NULL WHEN len(askVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(askVol) < len(askVol) THEN NULL ELSE CAST(list_sum(askVol) AS BIGINT) END AS a, CASE WHEN bidVol IS NULL THEN NULL WHEN len(bidVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(bidVol) < len(bidVol) THEN NULL ELSE CAST(list_sum(bidVol) AS BIGINT) END AS b, (askPrice[1] * bidVol[1] + bidPrice[1] * askVol[1]) / NULLIF(askVol[1] + bidVol[1], 0) AS mp
      FROM d WHERE lastPrice IS NOT NULL AND NOT isnan(lastPrice) AND lastPrice > 0 AND time IS NOT NULL AND stock_code IS NOT NULL)
SELECT stock_code, make_timestamp(minute_ms * 1000) AS window_start, count(*) AS n_ticks,
  avg((a - b) / NULLIF(a + b, 0)) AS avg_obi, avg(mp) AS avg_micro_price
FROM f GROUP BY stock_code, minute_ms
