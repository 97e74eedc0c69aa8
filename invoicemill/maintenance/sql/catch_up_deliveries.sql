WITH checked AS (
    SELECT *,
        pkid_invoice IS NOT NULL
        AND count(*) OVER (PARTITION BY pkid_invoice, received_at) = 1
        AND NOT ${is_faulty} AS is_valid
    FROM (${typed_invoices})
), judged AS (
    SELECT *,
        is_valid AND row_number() OVER (
            PARTITION BY pkid_invoice, is_valid ORDER BY received_at NULLS LAST
        ) = 1 AS is_loaded
    FROM checked
)
SELECT
    received_at,
    count(*) AS row_count,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    count(*) FILTER (is_valid AND NOT is_loaded) AS refused_rows,
    count(*) FILTER (is_loaded) AS loaded_rows,
    coalesce(sum(total_cost_invoice) FILTER (is_loaded AND isfinite(total_cost_invoice)), 0)
        AS loaded_sales,
    (sum(count(*) FILTER (is_loaded)) OVER (ORDER BY received_at NULLS LAST))::BIGINT AS layer_rows
FROM judged
GROUP BY received_at
