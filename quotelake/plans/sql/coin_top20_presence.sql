-- Per coin: full top-20 lists (snapshots with >= 20 cleaned rows) it entered, and its rank range.
WITH s AS (
    SELECT
        ingestion_timestamp, id,
        upper(replace(symbol, 'ß', 'SS')) AS symbol,
        CASE WHEN market_cap >= -9223372036854775808.0 AND market_cap < 9223372036854775808.0
             THEN trunc(market_cap)::BIGINT END AS market_cap
    FROM coin_quotes
    WHERE current_price IS NOT NULL AND NOT isnan(current_price)
      AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND current_price > 0
),
r AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY ingestion_timestamp
            ORDER BY market_cap DESC NULLS LAST, id ASC NULLS LAST, symbol ASC NULLS LAST) AS rank,
        count(*) OVER (PARTITION BY ingestion_timestamp) AS kept_rows
    FROM s
)
SELECT
    id,
    count(DISTINCT ingestion_timestamp)::BIGINT AS snapshots,
    count(*)::BIGINT AS appearances,
    min(rank)::INTEGER AS best_rank,
    max(rank)::INTEGER AS worst_rank,
    min(ingestion_timestamp) AS first_seen,
    max(ingestion_timestamp) AS last_seen
FROM r
WHERE rank <= 20 AND kept_rows >= 20 AND id IS NOT NULL
GROUP BY id
