-- Per snapshot, the number of rows with each kind of defect.
SELECT
    ingestion_timestamp,
    count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_id,
    count(*) FILTER (WHERE current_price IS NULL OR isnan(current_price) OR current_price <= 0)::BIGINT AS bad_price,
    count(*) FILTER (WHERE market_cap IS NULL OR isnan(market_cap) OR market_cap < 0
                        OR market_cap >= 9223372036854775808.0)::BIGINT AS bad_cap,
    count(*) FILTER (WHERE market_cap = 0)::BIGINT AS zero_cap,
    count(*) FILTER (WHERE total_volume IS NULL OR isnan(total_volume) OR total_volume < 0)::BIGINT AS bad_volume,
    count(*) FILTER (WHERE price_change_percentage_24h IS NULL OR isnan(price_change_percentage_24h))::BIGINT AS null_change,
    count(*) FILTER (WHERE last_updated IS NULL
        OR NOT regexp_matches(last_updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
        OR try_cast(CASE WHEN regexp_matches(last_updated, '(Z|[+-]\d{2}:\d{2})$') THEN last_updated
                         ELSE last_updated || 'Z' END AS TIMESTAMPTZ) IS NULL)::BIGINT AS bad_last_updated
FROM coin_quotes
GROUP BY ingestion_timestamp
