WITH c AS (
  SELECT data.edit_history_tweet_ids[1] AS root_id, data,
    CASE WHEN regexp_full_match(data.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
         THEN TRY_CAST(data.created_at AS TIMESTAMPTZ) END AS ts
  FROM post_envelopes
  WHERE data IS NOT NULL AND len(data.edit_history_tweet_ids) > 0),
best AS (
  SELECT root_id, data FROM (
    SELECT root_id, data, row_number() OVER (PARTITION BY root_id
      ORDER BY len(data.edit_history_tweet_ids) DESC, ts DESC NULLS LAST, data.id DESC NULLS LAST,
               data.text DESC NULLS LAST) AS rn
    FROM c) WHERE rn = 1),
versions AS (SELECT root_id, count(DISTINCT data.id) AS n_versions FROM c GROUP BY root_id)
SELECT b.root_id, b.data.id AS post_id, b.data.text AS text, b.data.created_at AS created_at, v.n_versions
FROM best b JOIN versions v ON b.root_id = v.root_id
