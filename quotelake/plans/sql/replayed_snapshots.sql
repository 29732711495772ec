-- Snapshots holding at least one row stored two or more times.
WITH g AS (
    SELECT ingestion_timestamp, count(*) AS copies
    FROM coin_quotes
    GROUP BY id, symbol, name, current_price, market_cap, total_volume, price_change_percentage_24h, price_change_percentage_7d_in_currency, circulating_supply, last_updated, image, ingestion_timestamp, year, month, day
)
SELECT
    ingestion_timestamp,
    sum(copies)::BIGINT AS rows,
    count(*)::BIGINT AS distinct_rows,
    (sum(copies) - count(*))::BIGINT AS repeated_rows
FROM g
GROUP BY ingestion_timestamp
HAVING max(copies) >= 2
