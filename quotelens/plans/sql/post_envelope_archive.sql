SELECT data, matching_rules FROM post_envelopes
