-- Upper-cased symbols used by more than one coin id.
WITH per_id AS (
    SELECT upper(replace(symbol, 'ß', 'SS')) AS symbol_key, id, count(*) AS n
    FROM coin_quotes
    WHERE id IS NOT NULL AND symbol IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    symbol_key,
    count(*)::BIGINT AS ids,
    sum(n)::BIGINT AS rows,
    list_sort(list(id)) AS ids_list
FROM per_id
GROUP BY symbol_key
HAVING count(*) >= 2
