-- Market statistics of the newest accepted fetch, one row even when it has no rows.
WITH acc AS (
    SELECT * FROM market_responses WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false)
),
newest AS (SELECT max(fetched_at) AS snapshot_at FROM acc),
a AS (
    SELECT fetched_at, json_extract(body, '$[*]') AS arr
    FROM acc
    WHERE fetched_at = (SELECT snapshot_at FROM newest)
      AND response_id IN (SELECT min(response_id) FROM acc GROUP BY fetched_at, body)
),
e AS (SELECT unnest(arr) AS element FROM a),
f AS (
    SELECT
        CASE WHEN json_type(element, '$.id') = 'VARCHAR' THEN element ->> '$.id' END AS id,
        CASE WHEN json_type(element, '$.current_price') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN (element ->> '$.current_price')::DOUBLE
         WHEN json_type(element, '$.current_price') = 'VARCHAR' AND regexp_matches(element ->> '$.current_price', '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN (element ->> '$.current_price')::DOUBLE END AS current_price,
        CASE WHEN json_type(element, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN (element ->> '$.market_cap')::DOUBLE
         WHEN json_type(element, '$.market_cap') = 'VARCHAR' AND regexp_matches(element ->> '$.market_cap', '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN (element ->> '$.market_cap')::DOUBLE END AS market_cap,
        CASE WHEN json_type(element, '$.price_change_percentage_24h') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN (element ->> '$.price_change_percentage_24h')::DOUBLE
         WHEN json_type(element, '$.price_change_percentage_24h') = 'VARCHAR' AND regexp_matches(element ->> '$.price_change_percentage_24h', '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN (element ->> '$.price_change_percentage_24h')::DOUBLE END AS price_change_percentage_24h
    FROM e
),
k AS (
    SELECT *,
        CASE WHEN market_cap >= -9223372036854775808.0 AND market_cap < 9223372036854775808.0
             THEN trunc(market_cap)::BIGINT END AS cap_long
    FROM f
    WHERE current_price IS NOT NULL AND NOT isnan(current_price)
      AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND current_price > 0
),
s AS (
    SELECT
        count(id)::BIGINT AS total_coins,
        CASE WHEN sum(cap_long::HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
             THEN sum(cap_long::HUGEINT)::BIGINT END AS total_market_cap,
        avg(price_change_percentage_24h) AS avg_24h_change,
        max(current_price) AS highest_price,
        min(current_price) AS lowest_price
    FROM k
)
SELECT n.snapshot_at, s.* FROM newest n CROSS JOIN s
