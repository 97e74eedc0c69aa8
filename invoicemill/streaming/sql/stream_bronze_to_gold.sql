SELECT
    category,
    sum(total_cost_invoice) AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    count(*) AS num_orders
FROM (FROM (${typed_invoices}) QUALIFY ${is_valid})
GROUP BY ALL
