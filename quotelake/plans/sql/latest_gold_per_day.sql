-- For each stored gold day, the rows of its newest run.
WITH ranked AS (
    SELECT year, month, day, run_id,
        row_number() OVER (PARTITION BY year, month, day
                           ORDER BY snapshot_at DESC, run_at DESC, run_id DESC) AS rn
    FROM (SELECT DISTINCT year, month, day, run_id, snapshot_at, run_at FROM gold_top20_runs)
),
per_day AS (
    SELECT year, month, day, count(DISTINCT run_id)::BIGINT AS runs_that_day
    FROM gold_top20_runs GROUP BY ALL
)
SELECT g.year, g.month, g.day, g.rank, g.run_id, g.snapshot_at, g.name, g.symbol, g.current_price,
       g.market_cap, g.total_volume, g.price_change_percentage_24h, p.runs_that_day
FROM gold_top20_runs g
JOIN ranked r ON r.year = g.year AND r.month = g.month AND r.day = g.day AND r.run_id = g.run_id AND r.rn = 1
JOIN per_day p ON p.year = g.year AND p.month = g.month AND p.day = g.day
