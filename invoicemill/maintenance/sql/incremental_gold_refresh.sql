-- A refresh must equal a full rebuild from the corrected invoices.
WITH corrected AS (${upsert_invoice_corrections})
FROM (WITH processed_invoices AS (FROM corrected) ${aggregate_gold_tables})
