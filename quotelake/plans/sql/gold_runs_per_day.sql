-- Per stored gold day: runs, rows, short runs, snapshot span and late runs.
WITH per_run AS (
    SELECT year, month, day, run_id, count(*) AS n,
           min(snapshot_at) AS first_s, max(snapshot_at) AS last_s,
           bool_or(run_at > snapshot_at + INTERVAL 1 HOUR) AS late
    FROM gold_top20_runs
    GROUP BY ALL
)
SELECT
    year, month, day,
    count(*)::BIGINT AS runs,
    sum(n)::BIGINT AS rows,
    count(*) FILTER (WHERE n < 20)::BIGINT AS short_runs,
    min(first_s) AS first_snapshot,
    max(last_s) AS last_snapshot,
    count(*) FILTER (WHERE late)::BIGINT AS late_runs
FROM per_run
GROUP BY year, month, day
