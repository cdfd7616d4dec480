SELECT data.id AS post_id,
  string_split(trim(regexp_replace(regexp_replace(regexp_replace(lower(data.text),
    'http[^ \t\n\x0B\f\r]+|www[^\n\r\x{85}\x{2028}\x{2029}][^ \t\n\x0B\f\r]+', '', 'g'),
    '[^a-zA-Z \t\n\x0B\f\r\x{4E00}-\x{9FFF}]', '', 'g'),
    '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), ' ') AS tokens
FROM post_envelopes
WHERE data IS NOT NULL AND data.text IS NOT NULL
