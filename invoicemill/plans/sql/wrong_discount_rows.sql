SELECT * EXCLUDE (broken) FROM (${flagged_invoices}) WHERE 'wrong_discount' IN broken
