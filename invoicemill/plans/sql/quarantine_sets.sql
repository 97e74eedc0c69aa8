SELECT '26-01-01' AS data_date, *
FROM (
    (${stream_quarantine_rows})
    UNION ALL BY NAME
    SELECT 'duplicates_invoice' AS rule_name, pkid_invoice_unvalid AS pkid_invoice
    FROM (${duplicate_invoice_keys})
)
