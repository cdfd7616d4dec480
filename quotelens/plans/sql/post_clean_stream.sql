-- Payload bytes as UTF-8 text: the hex form is split into valid UTF-8 sequences and maximal
-- invalid subparts, and each invalid part becomes U+FFFD (bytes EF BF BD).
WITH m AS (
  SELECT "timestamp",
    CASE WHEN value IS NULL THEN NULL ELSE decode(unhex(array_to_string(list_transform(
      regexp_extract_all(hex(value), '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-C][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|E[EF][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F]|E[1-9A-C][89AB][0-9A-F]|ED[89][0-9A-F]|E[EF][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|[0-9A-F]{2})'),
      lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-C][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|E[EF][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN t ELSE 'EFBFBD' END), ''))) END AS message
  FROM post_messages),
t AS (
  SELECT "timestamp", message,
    CASE WHEN coalesce(try(json_valid(message)), false) AND try(json_type(message)) = 'OBJECT'
       AND try(json_type(message, '$.message')) = 'VARCHAR'
     THEN json_extract_string(message, '$.message') END AS text
  FROM m),
c AS (
  SELECT message, text, lower(text) AS lower_message FROM t WHERE text IS NOT NULL),
u AS (
  SELECT *, regexp_replace(lower_message, 'http[^ \t\n\x0B\f\r]+|www[^\n\r\x{85}\x{2028}\x{2029}][^ \t\n\x0B\f\r]+', '', 'g') AS no_urls FROM c),
l AS (
  SELECT *, regexp_replace(no_urls, '[^a-zA-Z \t\n\x0B\f\r\x{4E00}-\x{9FFF}]', '', 'g') AS only_alpha_or_chinese FROM u),
r AS (
  SELECT *, trim(regexp_replace(only_alpha_or_chinese, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS trimmed FROM l)
SELECT message, struct_pack(message := text) AS value, lower_message, no_urls, only_alpha_or_chinese,
  trimmed, string_split(trimmed, ' ') AS cleaned_data
FROM r
