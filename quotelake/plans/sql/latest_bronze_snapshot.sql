-- All bronze rows of the newest snapshot, uncleaned.
SELECT *
FROM coin_quotes
WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM coin_quotes)
