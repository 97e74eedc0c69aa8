SELECT * EXCLUDE (broken) FROM (${flagged_invoices}) WHERE 'unvalid_dates' IN broken
