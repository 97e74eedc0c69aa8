SELECT 'sales' AS schema_name, 'invoices' AS table_name, count(*) AS row_count,
    sum(total_cost_invoice) AS control_total
FROM processed_invoices
UNION ALL
SELECT 'insights', 'total_sales_by_category', count(*), sum(total_sales)
FROM (${total_sales_by_category})
UNION ALL
SELECT 'insights', 'avg_order_by_customer', count(*), sum(total_revenue)
FROM (${avg_order_by_customer})
UNION ALL
SELECT 'insights', 'sales_by_month', count(*), sum(monthly_sales) FROM (${sales_by_month})
UNION ALL
SELECT 'insights', 'sales_by_product', count(*), sum(total_sales) FROM (${sales_by_product})
UNION ALL
SELECT 'insights', 'returns_by_product', count(*), sum(returns) FROM (${returns_by_product})
