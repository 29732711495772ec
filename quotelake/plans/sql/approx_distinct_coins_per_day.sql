-- Per stored day: exact distinct coin ids and rows among valid quotes (the
-- query's estimate must lie within 5 % of this, and match it below 100).
SELECT
    year, month, day,
    count(DISTINCT id)::BIGINT AS distinct_coins,
    count(*)::BIGINT AS valid_rows
FROM coin_quotes
WHERE current_price IS NOT NULL AND NOT isnan(current_price)
  AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND current_price > 0
  AND id IS NOT NULL
GROUP BY year, month, day
