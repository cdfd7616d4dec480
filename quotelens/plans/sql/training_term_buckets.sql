-- Hashed term counts: words split as the tokenizer splits them, each word's UTF-8 bytes hashed
-- with MurmurHash3 (x86, 32-bit, seed 42) and taken non-negative modulo 262144.
WITH r AS (
  SELECT DISTINCT id, message FROM sentiment_training
  WHERE message IS NOT NULL AND TRY_CAST(trim(label) AS DECIMAL(38, 18)) IN (0, 1)),
w AS (
  SELECT id, message, unnest(CASE WHEN NOT regexp_matches(message, '[ \t\n\x0B\f\r]') THEN [lower(message)]
       ELSE list_slice(regexp_split_to_array(lower(message), '[ \t\n\x0B\f\r]'), 1,
              coalesce(len(regexp_split_to_array(lower(message), '[ \t\n\x0B\f\r]'))
                - list_position(list_reverse(list_transform(regexp_split_to_array(lower(message), '[ \t\n\x0B\f\r]'),
                                                              lambda x: x <> '')), true) + 1, 0)) END) AS word FROM r),
x AS (
  SELECT id, message, hex(encode(word)) AS hx FROM w),
y AS (
  SELECT id, message, list_transform(range(0, len(hx) // 2), lambda i: ('0x' || substr(hx, 2 * i + 1, 2))::UBIGINT) AS b
  FROM x),
z AS (
  SELECT id, message, b, len(b) AS n,
    list_reduce(list_prepend(42::UBIGINT, list_transform(range(0, len(b) // 4), lambda i: b[4 * i + 1] | (b[4 * i + 2] << 8) | (b[4 * i + 3] << 16) | (b[4 * i + 4] << 24))),
                lambda h, k: ((((((xor(h, (((((((k) * 3432918353) & 4294967295) << 15) | ((((k) * 3432918353) & 4294967295) >> 17)) & 4294967295) * 461845907) & 4294967295)) << 13) | ((xor(h, (((((((k) * 3432918353) & 4294967295) << 15) | ((((k) * 3432918353) & 4294967295) >> 17)) & 4294967295) * 461845907) & 4294967295)) >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295)) AS h
  FROM y),
t AS (
  SELECT id, message, xor(CASE WHEN n % 4 = 0 THEN h ELSE xor(h, ((((((((CASE WHEN n % 4 >= 1 THEN b[n - n % 4 + 1] ELSE 0::UBIGINT END) | (CASE WHEN n % 4 >= 2 THEN b[n - n % 4 + 2] << 8 ELSE 0::UBIGINT END) | (CASE WHEN n % 4 >= 3 THEN b[n - n % 4 + 3] << 16 ELSE 0::UBIGINT END)) * 3432918353) & 4294967295) << 15) | (((((CASE WHEN n % 4 >= 1 THEN b[n - n % 4 + 1] ELSE 0::UBIGINT END) | (CASE WHEN n % 4 >= 2 THEN b[n - n % 4 + 2] << 8 ELSE 0::UBIGINT END) | (CASE WHEN n % 4 >= 3 THEN b[n - n % 4 + 3] << 16 ELSE 0::UBIGINT END)) * 3432918353) & 4294967295) >> 17)) & 4294967295) * 461845907) & 4294967295) END, n::UBIGINT) AS h FROM z),
f1 AS (SELECT id, message, ((xor(h, h >> 16)) * 2246822507) & 4294967295 AS h FROM t),
f2 AS (SELECT id, message, ((xor(h, h >> 13)) * 3266489909) & 4294967295 AS h FROM f1),
f3 AS (SELECT id, message, xor(h, h >> 16) AS h FROM f2),
s AS (SELECT id, message, CASE WHEN h >= 2147483648 THEN h::BIGINT - 4294967296 ELSE h::BIGINT END AS signed FROM f3)
SELECT id, message, CAST(((signed % 262144) + 262144) % 262144 AS INTEGER) AS bucket, CAST(count(*) AS DOUBLE) AS tf
FROM s GROUP BY id, message, bucket
