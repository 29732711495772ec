-- Cleaned price and market cap of coin 'bitvault' per snapshot; the largest
-- market cap wins within a snapshot, then the largest price.
WITH r AS (
    SELECT *, row_number() OVER (
        PARTITION BY ingestion_timestamp
        ORDER BY market_cap DESC, current_price DESC, price_change_percentage_24h DESC NULLS LAST) AS rn
    FROM coin_quotes
    WHERE id = 'bitvault'
      AND current_price IS NOT NULL AND NOT isnan(current_price)
      AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND current_price > 0
)
SELECT
    ingestion_timestamp,
    current_price,
    CASE WHEN market_cap >= -9223372036854775808.0 AND market_cap < 9223372036854775808.0
         THEN trunc(market_cap)::BIGINT END AS market_cap,
    price_change_percentage_24h
FROM r
WHERE rn = 1
