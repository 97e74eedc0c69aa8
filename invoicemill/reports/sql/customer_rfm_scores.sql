WITH customers AS (
    SELECT
        fkid_customer,
        max(date_of_invoice) AS last_order,
        count(*) AS num_orders,
        ${finite_sales} AS total_revenue
    FROM processed_invoices
    WHERE fkid_customer IS NOT NULL AND date_of_invoice IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY num_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY round(total_revenue, 6)) - 1) // count(*) OVER ())::INT
        AS revenue_score
FROM customers
