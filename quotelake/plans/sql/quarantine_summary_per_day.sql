-- Per stored day and drop rule: rows removed by cleaning, snapshots affected,
-- and their share of all rows of the day.
WITH r AS (
    SELECT *,
        CASE WHEN current_price IS NULL OR isnan(current_price) OR market_cap IS NULL OR isnan(market_cap)
             THEN 'incomplete'
             WHEN current_price <= 0 THEN 'non_positive_price' END AS reason
    FROM coin_quotes
),
totals AS (SELECT year, month, day, count(*) AS day_rows FROM coin_quotes GROUP BY ALL)
SELECT r.year, r.month, r.day, r.reason,
       count(*)::BIGINT AS rows,
       count(DISTINCT r.ingestion_timestamp)::BIGINT AS snapshots,
       count(*) / any_value(t.day_rows) AS share
FROM r JOIN totals t ON t.year = r.year AND t.month = r.month AND t.day = r.day
WHERE r.reason IS NOT NULL
GROUP BY r.year, r.month, r.day, r.reason
