SELECT category, sum(total_cost_invoice) AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM processed_invoices
GROUP BY ALL
