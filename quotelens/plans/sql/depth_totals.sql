SELECT _id, CASE WHEN askVol IS NULL THEN NULL WHEN len(askVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(askVol) < len(askVol) THEN NULL ELSE CAST(list_sum(askVol) AS BIGINT) END AS total_askVol, CASE WHEN bidVol IS NULL THEN NULL WHEN len(bidVol) = 0 THEN CAST(0 AS BIGINT) WHEN list_count(bidVol) < len(bidVol) THEN NULL ELSE CAST(list_sum(bidVol) AS BIGINT) END AS total_bidVol FROM quote_ticks
