WITH states AS (
    SELECT false AS corrected, * FROM processed_invoices
    UNION ALL
    SELECT true, * FROM (${upsert_invoice_corrections})
), values_held AS (
    SELECT pkid_invoice, count(DISTINCT [COLUMNS(* EXCLUDE (corrected, pkid_invoice))])
    FROM states
    GROUP BY pkid_invoice
), columns AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE processed_invoices)
), changes AS (
    SELECT pkid_invoice, string_agg(column_name, ',' ORDER BY place) AS changed_columns
    FROM (UNPIVOT values_held ON COLUMNS(* EXCLUDE (pkid_invoice)) INTO NAME column_name VALUE n)
    JOIN columns USING (column_name)
    WHERE n > 1
    GROUP BY ALL
)
SELECT
    pkid_invoice,
    CASE
        WHEN bool_and(corrected) THEN 'added'
        WHEN NOT bool_or(corrected) THEN 'removed'
        WHEN changed_columns IS NOT NULL THEN 'changed'
    END AS change_kind,
    changed_columns,
    max(total_cost_invoice) FILTER (NOT corrected) AS old_total,
    max(total_cost_invoice) FILTER (corrected) AS new_total
FROM states LEFT JOIN changes USING (pkid_invoice)
GROUP BY pkid_invoice, changed_columns
HAVING change_kind IS NOT NULL
