-- The formatted table of the newest stored top-20 run: prices with 4
-- decimals, market cap with none, 24 h change as a percentage.
WITH best AS (
    SELECT run_id FROM gold_top20_runs
    ORDER BY snapshot_at DESC, run_at DESC, run_id DESC
    LIMIT 1
)
SELECT
    rank,
    name AS "Name",
    symbol AS "Symbol",
    CASE WHEN current_price IS NOT NULL THEN '$' || format('{:,.4f}', current_price) END AS "Price (USD)",
    CASE WHEN market_cap IS NOT NULL THEN '$' || format('{:,.0f}', market_cap::DOUBLE) END AS "Market Cap",
    CASE WHEN price_change_percentage_24h IS NOT NULL
         THEN format('{:.2f}', price_change_percentage_24h) || '%' END AS "24h Change %"
FROM gold_top20_runs
WHERE run_id = (SELECT run_id FROM best)
