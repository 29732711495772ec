-- Volatility, deepest fall and correlation with coin 'bitvault' of daily closes.
WITH kept AS (
  SELECT id, CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, ingestion_timestamp AS quoted, current_price AS price, market_cap AS cap
  FROM coin_quotes
  WHERE id IS NOT NULL AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND NOT isnan(current_price) AND current_price > 0
), closes AS (
  SELECT id, date, price AS close
  FROM kept
  QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY quoted DESC, cap DESC, price DESC) = 1
), daily AS (
  SELECT today.id, today.date,
         today.close / before.close - 1 AS change,
         1 - today.close / max(today.close) OVER (PARTITION BY today.id ORDER BY today.date) AS fall
  FROM closes AS today
  LEFT JOIN closes AS before ON before.id = today.id AND before.date = today.date - 1
), compared AS (
  SELECT daily.*, leader.change AS leader
  FROM daily
  LEFT JOIN daily AS leader ON leader.id = 'bitvault' AND leader.date = daily.date
), together AS (
  SELECT id, corr(change, leader) AS r
  FROM compared
  WHERE change IS NOT NULL AND leader IS NOT NULL
  GROUP BY id
  HAVING count(*) >= 3 AND min(change) < max(change) AND min(leader) < max(leader)
)
SELECT id,
       count(*) AS days,
       count(change) AS returns,
       stddev_samp(change) AS volatility,
       max(fall) AS max_drawdown,
       max(r) AS benchmark_correlation
FROM compared
LEFT JOIN together USING (id)
GROUP BY id
