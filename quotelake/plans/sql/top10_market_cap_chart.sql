-- Ranks 1-10 of the newest stored top-20 run, market cap in billions.
WITH best AS (
    SELECT run_id FROM gold_top20_runs
    ORDER BY snapshot_at DESC, run_at DESC, run_id DESC
    LIMIT 1
)
SELECT rank, name, market_cap / 1e9 AS market_cap_billions
FROM gold_top20_runs
WHERE run_id = (SELECT run_id FROM best) AND rank <= 10
