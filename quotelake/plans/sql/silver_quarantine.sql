-- Bronze rows that cleaning drops, with the rule that dropped them.
SELECT
    id, symbol, name, current_price, market_cap, total_volume,
    price_change_percentage_24h, price_change_percentage_7d_in_currency,
    circulating_supply, last_updated, image, ingestion_timestamp,
    CASE WHEN current_price IS NULL OR isnan(current_price) OR market_cap IS NULL OR isnan(market_cap)
         THEN 'incomplete' ELSE 'non_positive_price' END AS reason
FROM coin_quotes
WHERE NOT (current_price IS NOT NULL AND NOT isnan(current_price)
           AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND current_price > 0)
