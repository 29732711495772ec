-- Per coin and UTC day: prices of its first and last quote, extremes, and the change since its last close.
WITH kept AS (
  SELECT id, CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, ingestion_timestamp AS quoted, current_price AS price, market_cap AS cap
  FROM coin_quotes
  WHERE id IS NOT NULL AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND NOT isnan(current_price) AND current_price > 0
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY id, date ORDER BY quoted, cap DESC, price DESC) AS from_first,
         row_number() OVER (PARTITION BY id, date ORDER BY quoted DESC, cap DESC, price DESC) AS from_last
  FROM kept
), days AS (
  SELECT id, date,
         max(price) FILTER (WHERE from_first = 1) AS open,
         max(price) AS high,
         min(price) AS low,
         max(price) FILTER (WHERE from_last = 1) AS close,
         count(DISTINCT quoted) AS quotes,
         max(cap) FILTER (WHERE from_last = 1) AS cap
  FROM ranked
  GROUP BY id, date
)
SELECT id, date, open, high, low, close, quotes,
       CASE WHEN cap >= -9223372036854775808.0 AND cap < 9223372036854775808.0 THEN CAST(trunc(cap) AS BIGINT) END AS close_market_cap,
       100 * (close / lag(close) OVER (PARTITION BY id ORDER BY date) - 1) AS change_pct
FROM days
