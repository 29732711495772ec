-- The price that a coin had a day before each of its quotes.
WITH quotes AS (
  SELECT id, ingestion_timestamp AS quoted, current_price AS price,
         CASE WHEN NOT isnan(price_change_percentage_24h) THEN price_change_percentage_24h END AS change
  FROM coin_quotes
  WHERE id IS NOT NULL AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND NOT isnan(current_price) AND current_price > 0
  QUALIFY row_number() OVER (PARTITION BY id, quoted ORDER BY market_cap DESC, current_price DESC, change DESC NULLS LAST) = 1
)
SELECT asking.id,
       asking.quoted - INTERVAL 1 DAY AS requested_at,
       known.quoted AS quoted_at,
       known.price AS price,
       100 * (asking.price / known.price - 1) AS actual_change,
       asking.change AS reported_change
FROM quotes AS asking
ASOF LEFT JOIN quotes AS known ON known.id = asking.id AND known.quoted <= asking.quoted - INTERVAL 1 DAY
