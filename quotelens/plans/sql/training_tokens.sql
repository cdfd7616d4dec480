WITH r AS (
  SELECT id, message FROM sentiment_training
  WHERE message IS NOT NULL AND TRY_CAST(trim(label) AS DECIMAL(38, 18)) IN (0, 1)),
s AS (
  SELECT id, regexp_split_to_array(lower(message), '[ \t\n\x0B\f\r]') AS parts,
    regexp_matches(message, '[ \t\n\x0B\f\r]') AS has_space
  FROM r)
SELECT id,
  CASE WHEN NOT has_space THEN parts
       ELSE list_slice(parts, 1, coalesce(len(parts)
              - list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true) + 1, 0)) END AS words
FROM s
