-- Headline figures of the newest stored top-20 run, with display strings.
WITH best AS (
    SELECT run_id FROM gold_top20_runs
    ORDER BY snapshot_at DESC, run_at DESC, run_id DESC
    LIMIT 1
),
m AS (
    SELECT
        run_id,
        arg_min(current_price, rank) FILTER (WHERE symbol = 'BTC') AS btc_price,
        arg_min(current_price, rank) FILTER (WHERE symbol = 'ETH') AS eth_price,
        count(*) FILTER (WHERE price_change_percentage_24h > 0)::BIGINT AS gainers,
        count(*)::BIGINT AS coins,
        avg(price_change_percentage_24h) AS avg_change
    FROM gold_top20_runs
    WHERE run_id = (SELECT run_id FROM best)
    GROUP BY run_id
)
SELECT
    run_id, btc_price, eth_price, gainers, coins, avg_change,
    CASE WHEN btc_price IS NOT NULL THEN '$' || format('{:,.2f}', btc_price) END AS btc_text,
    CASE WHEN eth_price IS NOT NULL THEN '$' || format('{:,.2f}', eth_price) END AS eth_text,
    gainers || ' / ' || coins AS gainers_text,
    CASE WHEN avg_change IS NOT NULL THEN format('{:.2f}', avg_change) || '%' END AS avg_change_text
FROM m
