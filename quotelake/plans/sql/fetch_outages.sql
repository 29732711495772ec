-- Runs of failed fetches between two good ones, in order of fetch time.
WITH fetches AS (
  SELECT fetched_at,
         bool_or(coalesce(status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)) AS good,
         bool_or(coalesce(status = 429, false)) AS throttled
  FROM market_responses
  GROUP BY fetched_at
), around AS (
  SELECT *,
         max(CASE WHEN good THEN fetched_at END) OVER (ORDER BY fetched_at) AS last_good_at,
         min(CASE WHEN good THEN fetched_at END) OVER (ORDER BY fetched_at DESC) AS next_good_at
  FROM fetches
)
SELECT min(fetched_at) AS first_failed_at,
       max(fetched_at) AS last_failed_at,
       count(*) AS failed_fetches,
       count(*) FILTER (WHERE throttled) AS throttled,
       last_good_at,
       next_good_at,
       CAST(floor((epoch_us(next_good_at) - epoch_us(last_good_at)) / 1000000) AS BIGINT) AS gap_seconds
FROM around
WHERE NOT good
GROUP BY last_good_at, next_good_at
