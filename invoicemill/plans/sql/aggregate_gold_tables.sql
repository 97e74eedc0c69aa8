SELECT gold_table, group_key, sales_total, sales_mean, units, num_orders, returns, return_rate
FROM (
    SELECT 'total_sales_by_category' AS gold_table, category AS group_key,
        total_sales AS sales_total, total_quantity AS units
    FROM (${total_sales_by_category})
    UNION ALL BY NAME
    SELECT 'avg_order_by_customer' AS gold_table, fkid_customer AS group_key,
        total_revenue AS sales_total, avg_order_value AS sales_mean, num_orders
    FROM (${avg_order_by_customer})
    UNION ALL BY NAME
    SELECT 'sales_by_month' AS gold_table, printf('%04d-%02d', year, month) AS group_key,
        monthly_sales AS sales_total, avg_order_value AS sales_mean
    FROM (${sales_by_month})
    UNION ALL BY NAME
    SELECT 'sales_by_product' AS gold_table, product_sku AS group_key,
        total_sales AS sales_total, total_quantity_sold AS units
    FROM (${sales_by_product})
    UNION ALL BY NAME
    SELECT 'returns_by_product' AS gold_table, product_sku AS group_key,
        total_orders AS num_orders, returns, return_rate
    FROM (${returns_by_product})
)
