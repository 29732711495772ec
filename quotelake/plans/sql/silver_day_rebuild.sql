-- Top 20 of every snapshot on the repaired UTC days, whatever date its rows are stored under.
WITH s AS (
    SELECT
        ingestion_timestamp, id, name,
        upper(replace(symbol, 'ß', 'SS')) AS symbol,
        current_price, price_change_percentage_24h,
        CASE WHEN market_cap >= -9223372036854775808.0 AND market_cap < 9223372036854775808.0
             THEN trunc(market_cap)::BIGINT END AS market_cap,
        CASE WHEN NOT isnan(total_volume) AND total_volume >= -9223372036854775808.0
                  AND total_volume < 9223372036854775808.0
             THEN trunc(total_volume)::BIGINT END AS total_volume
    FROM coin_quotes
    WHERE current_price IS NOT NULL AND NOT isnan(current_price)
      AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND current_price > 0
      AND (timezone('UTC', ingestion_timestamp)::DATE BETWEEN DATE '2025-04-14' AND DATE '2025-04-20'
           OR timezone('UTC', ingestion_timestamp)::DATE IN (DATE '2025-05-29', DATE '2025-07-15'))
),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY ingestion_timestamp
        ORDER BY market_cap DESC NULLS LAST, id ASC NULLS LAST, symbol ASC NULLS LAST) AS rank
    FROM s
)
SELECT
    ingestion_timestamp,
    rank::INTEGER AS rank,
    name,
    symbol,
    round(current_price::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS current_price,
    market_cap,
    total_volume,
    round(price_change_percentage_24h::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS price_change_percentage_24h
FROM r
WHERE rank <= 20
