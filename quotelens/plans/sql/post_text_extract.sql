SELECT data.id AS post_id, data.text AS text FROM post_envelopes
WHERE data IS NOT NULL AND data.text IS NOT NULL
