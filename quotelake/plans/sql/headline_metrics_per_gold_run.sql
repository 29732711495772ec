-- Headline figures of every archived top-20 run.
SELECT
    run_id,
    max(run_at) AS run_at,
    max(snapshot_at) AS snapshot_at,
    arg_min(current_price, rank) FILTER (WHERE symbol = 'BTC') AS btc_price,
    arg_min(current_price, rank) FILTER (WHERE symbol = 'ETH') AS eth_price,
    count(*) FILTER (WHERE price_change_percentage_24h > 0)::BIGINT AS gainers,
    count(*)::BIGINT AS coins,
    avg(price_change_percentage_24h) AS avg_change
FROM gold_top20_runs
GROUP BY run_id
