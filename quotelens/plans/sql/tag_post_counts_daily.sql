WITH e AS (
  SELECT data.id AS post_id, data.created_at AS created_at,
    list_distinct(list_filter(
      list_transform(matching_rules, lambda r: regexp_replace(r.tag,
        '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
      lambda t: t IS NOT NULL AND t <> '')) AS tags
  FROM post_envelopes WHERE data IS NOT NULL),
d AS (
  SELECT post_id, unnest(tags) AS tag,
    CAST(CAST(TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' + INTERVAL 8 HOUR AS TIMESTAMP) AS DATE) AS day
  FROM e WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z'))
SELECT tag, day, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts
FROM d WHERE day IS NOT NULL GROUP BY 1, 2
