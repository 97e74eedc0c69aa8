FROM processed_invoices
UNION ALL
FROM (${validate_invoices}) ANTI JOIN processed_invoices USING (pkid_invoice)
