SELECT
    year(date_of_invoice)::INT AS year,
    month(date_of_invoice)::INT AS month,
    warehouse_location,
    rule_name,
    count(*) AS total_rows,
    count(*) FILTER (rule_name IN broken) AS flagged_rows,
    count(*) FILTER (rule_name IN broken) / count(*) AS flagged_rate
FROM (SELECT *, unnest(${rule_names}) AS rule_name FROM (${flagged_invoices}))
GROUP BY ALL
