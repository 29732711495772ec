-- Responses overtaken by a later fetch that landed earlier (all pairs, brute force).
SELECT
    r.response_id,
    r.fetched_at,
    r.landed_at,
    count(*)::BIGINT AS overtaken_by,
    floor((epoch_us(r.landed_at) - epoch_us(r.fetched_at)) / 1000000.0)::BIGINT AS delay_seconds
FROM market_responses r
JOIN market_responses s ON s.fetched_at > r.fetched_at AND s.landed_at < r.landed_at
GROUP BY r.response_id, r.fetched_at, r.landed_at
