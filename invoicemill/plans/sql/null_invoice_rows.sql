SELECT * EXCLUDE (broken) FROM (${flagged_invoices}) WHERE 'null_invoice' IN broken
