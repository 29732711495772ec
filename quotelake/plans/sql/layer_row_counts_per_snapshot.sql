-- Rows fetched and rows kept by cleaning, per snapshot.
SELECT
    ingestion_timestamp,
    count(*)::BIGINT AS bronze_rows,
    count(*) FILTER (WHERE current_price IS NOT NULL AND NOT isnan(current_price)
                       AND market_cap IS NOT NULL AND NOT isnan(market_cap)
                       AND current_price > 0)::BIGINT AS silver_rows,
    count(*) FILTER (WHERE current_price IS NULL OR isnan(current_price)
                        OR market_cap IS NULL OR isnan(market_cap))::BIGINT AS dropped_incomplete,
    count(*) FILTER (WHERE NOT (current_price IS NULL OR isnan(current_price)
                                OR market_cap IS NULL OR isnan(market_cap))
                       AND current_price <= 0)::BIGINT AS dropped_price
FROM coin_quotes
GROUP BY ingestion_timestamp
