-- What became of every landed fetch: its outcome, row counts and market figures.
WITH judged AS (
    SELECT *,
        CASE WHEN status IS NULL OR status <> 200 THEN 'status'
             WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty'
             WHEN NOT json_valid(body) THEN 'malformed'
             WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
        END AS reason
    FROM market_responses
),
fetches AS (
    SELECT fetched_at, bool_or(reason IS NULL) AS good, arg_min(reason, response_id) FILTER (WHERE reason IS NOT NULL) AS reason
    FROM judged GROUP BY fetched_at
),
bodies AS (SELECT DISTINCT fetched_at, body FROM judged WHERE reason IS NULL),
e AS (SELECT fetched_at, unnest(json_extract(body, '$[*]')) AS element FROM bodies),
f AS (
    SELECT
        fetched_at,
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
counted AS (
    SELECT *, coalesce(current_price > 0 AND market_cap IS NOT NULL, false) AS kept,
        CASE WHEN market_cap >= -9223372036854775808.0 AND market_cap < 9223372036854775808.0
             THEN trunc(market_cap)::HUGEINT END AS cap_long
    FROM f
),
s AS (
    SELECT fetched_at, count(*) AS bronze_rows, count(*) FILTER (WHERE kept) AS silver_rows,
        sum(cap_long) FILTER (WHERE kept) AS cap, avg(price_change_percentage_24h) FILTER (WHERE kept) AS avg_24h_change
    FROM counted GROUP BY fetched_at
)
SELECT
    fetched_at,
    CASE WHEN good THEN 'succeeded' ELSE 'failed' END AS status,
    CASE WHEN NOT good THEN reason END AS reason,
    coalesce(bronze_rows, 0) AS bronze_rows,
    coalesce(silver_rows, 0) AS silver_rows,
    CASE WHEN cap BETWEEN -9223372036854775808 AND 9223372036854775807 THEN cap::BIGINT END AS total_market_cap,
    avg_24h_change
FROM fetches LEFT JOIN s USING (fetched_at)
