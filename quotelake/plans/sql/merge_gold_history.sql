-- Archived top-20 runs (newest run per snapshot) upserted with per-snapshot
-- top 20 computed from bronze; bronze wins for the snapshots it holds.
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
),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY ingestion_timestamp
        ORDER BY market_cap DESC NULLS LAST, id ASC NULLS LAST, symbol ASC NULLS LAST) AS rank
    FROM s
),
fresh AS (
    SELECT
        ingestion_timestamp AS snapshot_at,
        rank::INTEGER AS rank,
        name,
        symbol,
        round(current_price::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS current_price,
        market_cap,
        total_volume,
        round(price_change_percentage_24h::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE AS price_change_percentage_24h,
        true AS from_bronze
    FROM r
    WHERE rank <= 20
),
chosen AS (
    SELECT snapshot_at, run_id FROM (
        SELECT snapshot_at, run_id,
            row_number() OVER (PARTITION BY snapshot_at ORDER BY run_at DESC, run_id DESC) AS rn
        FROM (SELECT DISTINCT snapshot_at, run_id, run_at FROM gold_top20_runs)
    ) WHERE rn = 1
),
archive AS (
    SELECT g.snapshot_at, g.rank, g.name, g.symbol, g.current_price, g.market_cap, g.total_volume,
           g.price_change_percentage_24h, false AS from_bronze
    FROM gold_top20_runs g
    JOIN chosen c ON c.snapshot_at = g.snapshot_at AND c.run_id = g.run_id
    WHERE g.snapshot_at NOT IN (SELECT snapshot_at FROM fresh)
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM archive
