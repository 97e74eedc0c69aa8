WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * EXCLUDE (received_at) FROM bronze_invoices)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
    coalesce(sum(n) FILTER (value <> ''), 0)::BIGINT AS filled_count,
    coalesce(sum(n) FILTER (value <> trim(value, ' ')), 0)::BIGINT AS padded_count,
    count(*) FILTER (value <> '') AS distinct_count,
    (max(length(value)) FILTER (value <> ''))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
    coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM (DESCRIBE bronze_invoices) LEFT JOIN counts USING (column_name)
WHERE column_name <> 'received_at'
GROUP BY ALL
