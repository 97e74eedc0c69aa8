SELECT
    year(date_of_invoice)::INT AS year,
    month(date_of_invoice)::INT AS month,
    sum(total_cost_invoice) AS monthly_sales,
    avg(total_cost_invoice) AS avg_order_value
FROM processed_invoices
GROUP BY ALL
