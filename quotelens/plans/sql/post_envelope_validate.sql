SELECT data.id AS post_id, reason IS NULL AS valid, reason FROM (
  SELECT data,
    CASE
      WHEN data IS NULL THEN 'no_data'
      WHEN data.text IS NULL
        OR regexp_full_match(data.text, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
        THEN 'no_text'
      WHEN data.id IS NULL OR data.id = '' OR data.edit_history_tweet_ids IS NULL
        OR len(data.edit_history_tweet_ids) = 0
        OR coalesce(data.edit_history_tweet_ids[len(data.edit_history_tweet_ids)] <> data.id, true)
        THEN 'bad_id'
      WHEN data.created_at IS NOT NULL AND NOT (
          regexp_full_match(data.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
          AND TRY_CAST(data.created_at AS TIMESTAMPTZ) IS NOT NULL)
        THEN 'bad_time'
      WHEN matching_rules IS NULL OR len(matching_rules) = 0 THEN 'no_rule'
      WHEN len(list_filter(matching_rules, lambda r: r IS NULL OR r.id IS NULL
                           OR NOT regexp_full_match(r.id, '[0-9]{1,20}'))) > 0
        THEN 'bad_rule_id'
    END AS reason
  FROM post_envelopes)
