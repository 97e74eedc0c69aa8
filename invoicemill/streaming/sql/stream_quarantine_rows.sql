FROM (SELECT unnest(broken) AS rule_name, * EXCLUDE (broken) FROM (${flagged_invoices}))
WHERE rule_name <> 'duplicates_invoice'
