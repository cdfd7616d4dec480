WITH e AS (
  SELECT data.id AS post_id, ' ' || lower(array_to_string(regexp_extract_all(data.text, '[A-Za-z0-9]+'), ' ')) || ' ' AS words,
    list_transform(matching_rules, lambda r: regexp_replace(r.tag,
      '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS tags,
    CASE WHEN regexp_full_match(data.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
      THEN CAST(CAST(TRY_CAST(data.created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' + INTERVAL 8 HOUR AS TIMESTAMP) AS DATE) END AS day
  FROM post_envelopes WHERE data.id IS NOT NULL AND data.text IS NOT NULL),
a AS (SELECT DISTINCT stock_code, lower(array_to_string(regexp_extract_all(alias, '[A-Za-z0-9]+'), ' ')) AS phrase FROM stock_aliases),
m AS (SELECT a.stock_code, e.day, e.post_id,
        EXISTS (SELECT 1 FROM sector_members s WHERE s.stock_code = a.stock_code AND list_contains(e.tags, s.stock_name)) AS tagged
      FROM e JOIN a ON a.phrase <> '' AND contains(e.words, ' ' || a.phrase || ' ') WHERE e.day IS NOT NULL)
SELECT stock_code, day, count(DISTINCT post_id) AS n_posts, count(DISTINCT post_id) FILTER (WHERE tagged) AS n_tagged,
  count(DISTINCT post_id) FILTER (WHERE tagged) / count(DISTINCT post_id) AS tag_share
FROM m GROUP BY 1, 2
