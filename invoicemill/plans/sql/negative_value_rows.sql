SELECT * EXCLUDE (broken) FROM (${flagged_invoices}) WHERE 'negative_values' IN broken
