-- Per snapshot and coin in its top 20: best rank, rank in the previous
-- snapshot that has cleaned rows, the move, and whether it just entered.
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
    SELECT *, row_number() OVER (
        PARTITION BY ingestion_timestamp
        ORDER BY market_cap DESC NULLS LAST, id ASC NULLS LAST, symbol ASC NULLS LAST) AS rank
    FROM s
),
best AS (
    SELECT ingestion_timestamp, id, min(rank) AS rank
    FROM r WHERE rank <= 20 AND id IS NOT NULL
    GROUP BY ALL
),
seq AS (
    SELECT ingestion_timestamp, row_number() OVER (ORDER BY ingestion_timestamp) AS seq
    FROM (SELECT DISTINCT ingestion_timestamp FROM r)
),
b AS (SELECT best.*, seq.seq FROM best JOIN seq USING (ingestion_timestamp))
SELECT
    cur.ingestion_timestamp,
    cur.id,
    cur.rank::INTEGER AS rank,
    prev.rank::INTEGER AS previous_rank,
    (prev.rank - cur.rank)::INTEGER AS rank_change,
    prev.rank IS NULL AS entered
FROM b cur
LEFT JOIN b prev ON prev.id = cur.id AND prev.seq = cur.seq - 1
