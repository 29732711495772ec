-- Per accepted response: coin objects lacking a usable value per number field.
WITH a AS (
    SELECT response_id, fetched_at, json_array_length(body)::INTEGER AS elements,
           json_extract(body, '$[*]') AS arr
    FROM market_responses
    WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false)
),
e AS (SELECT response_id, unnest(arr) AS element FROM a),
f AS (
    SELECT response_id,
        CASE WHEN json_type(element, '$.current_price') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN (element ->> '$.current_price')::DOUBLE
         WHEN json_type(element, '$.current_price') = 'VARCHAR' AND regexp_matches(element ->> '$.current_price', '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN (element ->> '$.current_price')::DOUBLE END AS current_price,
        CASE WHEN json_type(element, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN (element ->> '$.market_cap')::DOUBLE
         WHEN json_type(element, '$.market_cap') = 'VARCHAR' AND regexp_matches(element ->> '$.market_cap', '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN (element ->> '$.market_cap')::DOUBLE END AS market_cap,
        CASE WHEN json_type(element, '$.total_volume') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN (element ->> '$.total_volume')::DOUBLE
         WHEN json_type(element, '$.total_volume') = 'VARCHAR' AND regexp_matches(element ->> '$.total_volume', '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN (element ->> '$.total_volume')::DOUBLE END AS total_volume,
        CASE WHEN json_type(element, '$.price_change_percentage_24h') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN (element ->> '$.price_change_percentage_24h')::DOUBLE
         WHEN json_type(element, '$.price_change_percentage_24h') = 'VARCHAR' AND regexp_matches(element ->> '$.price_change_percentage_24h', '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN (element ->> '$.price_change_percentage_24h')::DOUBLE END AS price_change_percentage_24h,
        json_type(element, '$.market_cap') = 'VARCHAR' AND regexp_matches(element ->> '$.market_cap', '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') AS cap_text
    FROM e
),
c AS (
    SELECT response_id,
        count(*) FILTER (WHERE current_price IS NULL) AS missing_price,
        count(*) FILTER (WHERE market_cap IS NULL) AS missing_cap,
        count(*) FILTER (WHERE total_volume IS NULL) AS missing_volume,
        count(*) FILTER (WHERE price_change_percentage_24h IS NULL) AS missing_change,
        count(*) FILTER (WHERE cap_text) AS text_numbers
    FROM f
    GROUP BY response_id
)
SELECT a.response_id, a.fetched_at, a.elements,
    coalesce(c.missing_price, 0)::BIGINT AS missing_price,
    coalesce(c.missing_cap, 0)::BIGINT AS missing_cap,
    coalesce(c.missing_volume, 0)::BIGINT AS missing_volume,
    coalesce(c.missing_change, 0)::BIGINT AS missing_change,
    coalesce(c.text_numbers, 0)::BIGINT AS text_numbers
FROM a LEFT JOIN c ON a.response_id = c.response_id
