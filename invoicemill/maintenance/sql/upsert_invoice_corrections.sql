WITH winners AS (
    FROM invoice_corrections
    WHERE is_deleted OR NOT ${is_faulty}
    QUALIFY row_number() OVER (
        PARTITION BY pkid_invoice ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
FROM processed_invoices ANTI JOIN winners USING (pkid_invoice)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, is_deleted) FROM winners WHERE NOT is_deleted
