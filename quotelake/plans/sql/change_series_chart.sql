-- 24 h change per rank of the newest stored top-20 run.
WITH best AS (
    SELECT run_id FROM gold_top20_runs
    ORDER BY snapshot_at DESC, run_at DESC, run_id DESC
    LIMIT 1
)
SELECT rank, symbol, price_change_percentage_24h
FROM gold_top20_runs
WHERE run_id = (SELECT run_id FROM best)
