SELECT * EXCLUDE (broken) FROM (${flagged_invoices}) WHERE 'logical_constistency' IN broken
