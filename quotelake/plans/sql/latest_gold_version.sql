-- Rows of the newest stored top-20 run (greatest snapshot_at, run_at, run_id).
WITH best AS (
    SELECT run_id FROM gold_top20_runs
    ORDER BY snapshot_at DESC, run_at DESC, run_id DESC
    LIMIT 1
)
SELECT run_id, snapshot_at, rank, name, symbol, current_price, market_cap, total_volume,
       price_change_percentage_24h
FROM gold_top20_runs
WHERE run_id = (SELECT run_id FROM best)
