SELECT
    pkid_invoice,
    first(fkid_customer) AS fkid_customer,
    first(date_of_invoice) AS date_of_invoice,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS total_quantity,
    sum(total_cost_invoice) AS invoice_total
FROM (
    SELECT DISTINCT *, ${is_faulty} AS faulty, (fkid_customer, date_of_invoice) AS sale
    FROM preprocessed_invoices
    WHERE pkid_invoice IS NOT NULL
)
GROUP BY pkid_invoice
HAVING NOT bool_or(faulty) AND count(DISTINCT sale) = 1
