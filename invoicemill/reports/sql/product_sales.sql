-- The finite sales of each product.
SELECT product_sku, ${finite_sales} AS total_sales
FROM processed_invoices
WHERE product_sku IS NOT NULL
GROUP BY ALL
