-- Every cleaned bronze row as silver, processed at 2025-07-01T00:00:00Z.
SELECT
    id,
    upper(replace(symbol, 'ß', 'SS')) AS symbol,
    name,
    current_price,
    CASE WHEN market_cap >= -9223372036854775808.0 AND market_cap < 9223372036854775808.0
         THEN trunc(market_cap)::BIGINT END AS market_cap,
    CASE WHEN NOT isnan(total_volume) AND total_volume >= -9223372036854775808.0
              AND total_volume < 9223372036854775808.0
         THEN trunc(total_volume)::BIGINT END AS total_volume,
    price_change_percentage_24h,
    price_change_percentage_7d_in_currency,
    circulating_supply,
    CASE WHEN regexp_matches(last_updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(CASE WHEN regexp_matches(last_updated, '(Z|[+-]\d{2}:\d{2})$') THEN last_updated
                            ELSE last_updated || 'Z' END AS TIMESTAMPTZ)
         WHEN regexp_matches(last_updated, '^\d{4}(-\d{2}(-\d{2})?)?$')
         THEN try_cast(last_updated || substr('0000-01-01T00:00:00Z', length(last_updated) + 1) AS TIMESTAMPTZ) END AS last_updated,
    image,
    ingestion_timestamp,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS silver_processed_at,
    strftime(timezone('UTC', ingestion_timestamp), '%Y') AS year,
    strftime(timezone('UTC', ingestion_timestamp), '%m') AS month,
    strftime(timezone('UTC', ingestion_timestamp), '%d') AS day
FROM coin_quotes
WHERE current_price IS NOT NULL AND NOT isnan(current_price)
  AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND current_price > 0
