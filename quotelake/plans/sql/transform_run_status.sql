-- Per snapshot (from bronze or the run log): attempts, last outcome, pending.
WITH snaps AS (
    SELECT DISTINCT ingestion_timestamp AS snapshot_at FROM coin_quotes
    UNION
    SELECT DISTINCT snapshot_at FROM transform_runs
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_at ORDER BY started_at DESC, run_id DESC) AS rn
    FROM transform_runs
),
agg AS (
    SELECT snapshot_at, count(*) AS attempts, bool_or(status = 'succeeded') AS ok
    FROM transform_runs
    GROUP BY snapshot_at
)
SELECT
    s.snapshot_at,
    coalesce(a.attempts, 0)::BIGINT AS attempts,
    r.status AS last_status,
    coalesce(a.ok, false) AS succeeded,
    NOT coalesce(a.ok, false) AS pending,
    r.error AS last_error
FROM snaps s
LEFT JOIN agg a ON a.snapshot_at = s.snapshot_at
LEFT JOIN r ON r.snapshot_at = s.snapshot_at AND r.rn = 1
