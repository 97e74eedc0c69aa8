SELECT
    coalesce(broken[1], 'clean') AS outcome,
    outcome IN ('clean', 'null_rows') AS is_kept,
    count(*) AS row_count,
    count(DISTINCT pkid_invoice) AS invoice_count,
    ${finite_sales} AS amount
FROM (${flagged_invoices})
GROUP BY outcome
