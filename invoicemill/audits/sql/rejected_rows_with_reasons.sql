SELECT * EXCLUDE (broken), array_to_string(broken, ',') AS reasons
FROM (${flagged_invoices})
WHERE broken[1] <> 'null_rows'
