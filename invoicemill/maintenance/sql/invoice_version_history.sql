WITH versions AS (
    SELECT DISTINCT * FROM invoice_corrections
    UNION ALL BY NAME
    SELECT *, false AS is_deleted FROM processed_invoices
)
SELECT
    (row_number() OVER history)::INT AS version_no,
    change_id,
    changed_at AS valid_from,
    lead(changed_at) OVER history AS valid_to,
    is_deleted,
    valid_to IS NULL AS is_current,
    * EXCLUDE (change_id, changed_at, is_deleted)
FROM versions
WINDOW history AS (PARTITION BY pkid_invoice ORDER BY changed_at NULLS FIRST, change_id)
