WITH remaining AS (
    FROM processed_invoices
    WHERE (strftime(date_of_invoice, '%Y-%m') BETWEEN '2024-03' AND '2024-05') IS NOT TRUE
)
FROM remaining
UNION ALL
FROM (${validate_invoices}) ANTI JOIN remaining USING (pkid_invoice)
WHERE strftime(date_of_invoice, '%Y-%m') BETWEEN '2024-03' AND '2024-05'
