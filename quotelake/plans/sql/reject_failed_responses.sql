-- Every landed response: accepted or not, the first failing rule, array length.
SELECT
    response_id,
    fetched_at,
    status,
    coalesce(status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false), false) AS accepted,
    CASE WHEN status IS NULL OR status <> 200 THEN 'status'
         WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty'
         WHEN NOT json_valid(body) THEN 'malformed'
         WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
    END AS reason,
    CASE WHEN coalesce(status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false), false) THEN json_array_length(body)::INTEGER END AS elements
FROM market_responses
