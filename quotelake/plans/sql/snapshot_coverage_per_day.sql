-- Per stored day: snapshots, bronze rows, cleaned rows, distinct cleaned coins.
WITH q AS (
    SELECT *,
        (current_price IS NOT NULL AND NOT isnan(current_price)
         AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND current_price > 0) AS kept
    FROM coin_quotes
)
SELECT
    year, month, day,
    count(DISTINCT ingestion_timestamp)::BIGINT AS snapshots,
    count(*)::BIGINT AS bronze_rows,
    count(*) FILTER (WHERE kept)::BIGINT AS silver_rows,
    count(DISTINCT id) FILTER (WHERE kept)::BIGINT AS coins,
    min(ingestion_timestamp) AS first_snapshot,
    max(ingestion_timestamp) AS last_snapshot
FROM q
GROUP BY year, month, day
