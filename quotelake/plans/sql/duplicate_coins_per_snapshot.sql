-- Coins present more than once in a snapshot with differing rows.
WITH g AS (
    SELECT ingestion_timestamp, id, market_cap, count(*) AS copies
    FROM coin_quotes
    WHERE id IS NOT NULL
    GROUP BY id, symbol, name, current_price, market_cap, total_volume, price_change_percentage_24h, price_change_percentage_7d_in_currency, circulating_supply, last_updated, image, ingestion_timestamp, year, month, day
)
SELECT
    ingestion_timestamp,
    id,
    count(*)::BIGINT AS versions,
    sum(copies)::BIGINT AS rows,
    min(market_cap) FILTER (WHERE NOT isnan(market_cap)) AS min_market_cap,
    max(market_cap) FILTER (WHERE NOT isnan(market_cap)) AS max_market_cap
FROM g
GROUP BY ingestion_timestamp, id
HAVING count(*) >= 2
