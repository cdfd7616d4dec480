WITH t AS (
  SELECT unnest(string_split(trim(regexp_replace(regexp_replace(regexp_replace(lower(data.text),
    'http[^ \t\n\x0B\f\r]+|www[^\n\r\x{85}\x{2028}\x{2029}][^ \t\n\x0B\f\r]+', '', 'g'),
    '[^a-zA-Z \t\n\x0B\f\r\x{4E00}-\x{9FFF}]', '', 'g'),
    '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), ' ')) AS term
  FROM post_envelopes WHERE data IS NOT NULL AND data.text IS NOT NULL),
c AS (SELECT term, count(*) AS n FROM t WHERE term <> '' GROUP BY term)
SELECT term, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT term, n, row_number() OVER (ORDER BY n DESC, term ASC) AS rank FROM c) WHERE rank <= 100
