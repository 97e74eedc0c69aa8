SELECT
    fkid_customer,
    avg(total_cost_invoice) AS avg_order_value,
    count(*) AS num_orders,
    sum(total_cost_invoice) AS total_revenue
FROM processed_invoices
GROUP BY ALL
