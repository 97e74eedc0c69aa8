SELECT
    product_sku,
    count(*) FILTER (is_returned) AS returns,
    count(*) AS total_orders,
    count(*) FILTER (is_returned) / count(*) AS return_rate
FROM processed_invoices
GROUP BY ALL
