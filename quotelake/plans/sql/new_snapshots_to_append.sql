-- Accepted fetch times not yet in bronze, with first id, copies and element count.
SELECT
    fetched_at,
    min(response_id) AS response_id,
    count(*)::BIGINT AS copies,
    arg_min(json_array_length(body), response_id)::INTEGER AS elements
FROM market_responses
WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false)
  AND fetched_at NOT IN (SELECT ingestion_timestamp FROM coin_quotes)
GROUP BY fetched_at
