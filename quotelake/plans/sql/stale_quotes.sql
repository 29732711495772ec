-- Cleaned quotes whose source time lags the fetch by over 3600 s, or lies after it.
WITH s AS (
    SELECT
        ingestion_timestamp, id,
        upper(replace(symbol, 'ß', 'SS')) AS symbol,
        CASE WHEN regexp_matches(last_updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
             THEN try_cast(CASE WHEN regexp_matches(last_updated, '(Z|[+-]\d{2}:\d{2})$') THEN last_updated
                                ELSE last_updated || 'Z' END AS TIMESTAMPTZ) END AS last_updated
    FROM coin_quotes
    WHERE current_price IS NOT NULL AND NOT isnan(current_price)
      AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND current_price > 0
),
l AS (
    SELECT *, floor((epoch_us(ingestion_timestamp) - epoch_us(last_updated)) / 1000000.0)::BIGINT AS lag_seconds
    FROM s
    WHERE last_updated IS NOT NULL
)
SELECT ingestion_timestamp, id, symbol, last_updated, lag_seconds,
       CASE WHEN lag_seconds < 0 THEN 'future' ELSE 'stale' END AS kind
FROM l
WHERE lag_seconds > 3600 OR lag_seconds < 0
