-- Bronze rows stored under a date partition other than their UTC ingestion date.
WITH e AS (
    SELECT *,
        strftime(timezone('UTC', ingestion_timestamp), '%Y') AS expected_year,
        strftime(timezone('UTC', ingestion_timestamp), '%m') AS expected_month,
        strftime(timezone('UTC', ingestion_timestamp), '%d') AS expected_day
    FROM coin_quotes
)
SELECT ingestion_timestamp, year, month, day, expected_year, expected_month, expected_day,
       count(*)::BIGINT AS rows
FROM e
WHERE year IS DISTINCT FROM expected_year OR month IS DISTINCT FROM expected_month
   OR day IS DISTINCT FROM expected_day
GROUP BY ALL
