WITH rejected AS (
    SELECT pkid_invoice, count(*) AS rejected_rows
    FROM preprocessed_invoices ANTI JOIN (${validate_invoices}) USING (pkid_invoice)
    WHERE pkid_invoice IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT DISTINCT ON (pkid_invoice) *
    FROM invoice_corrections
    ORDER BY changed_at DESC, change_id DESC
)
SELECT
    pkid_invoice,
    rejected_rows,
    change_id,
    CASE
        WHEN change_id IS NULL THEN 'waiting'
        WHEN is_deleted THEN 'withdrawn'
        WHEN ${is_faulty} THEN 'still_faulty'
        ELSE 'released'
    END AS outcome,
    if(outcome = 'released', total_cost_invoice, NULL) AS released_total
FROM rejected LEFT JOIN latest USING (pkid_invoice)
