WITH products AS (
    SELECT
        category,
        product_sku,
        ${finite_sales} AS total_sales,
        count(*) AS total_orders,
        count(*) FILTER (is_returned) / count(*) AS return_rate
    FROM processed_invoices
    WHERE product_sku IS NOT NULL
    GROUP BY ALL
)
SELECT
    category,
    (row_number() OVER (
        PARTITION BY category ORDER BY round(total_sales, 6) DESC, product_sku
    ))::INT AS sales_rank,
    * EXCLUDE (category)
FROM products
QUALIFY sales_rank <= 10
