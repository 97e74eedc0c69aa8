SELECT
    product_sku,
    sum(quantity)::BIGINT AS total_quantity_sold,
    sum(total_cost_invoice) AS total_sales
FROM processed_invoices
GROUP BY ALL
