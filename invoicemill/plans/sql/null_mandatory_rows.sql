SELECT * EXCLUDE (broken) FROM (${flagged_invoices}) WHERE 'null_rows' IN broken
