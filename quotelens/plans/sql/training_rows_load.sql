SELECT id, message, CAST(TRY_CAST(trim(label) AS DECIMAL(38, 18)) AS INTEGER) AS label
FROM sentiment_training
WHERE message IS NOT NULL AND TRY_CAST(trim(label) AS DECIMAL(38, 18)) IN (0, 1)
