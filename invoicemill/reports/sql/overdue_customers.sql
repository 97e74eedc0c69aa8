WITH orders AS (
    SELECT *,
        date_of_invoice::DATE
            - lag(date_of_invoice::DATE) OVER (PARTITION BY fkid_customer ORDER BY date_of_invoice)
            AS pause
    FROM processed_invoices
    WHERE fkid_customer IS NOT NULL AND date_of_invoice <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT
    fkid_customer,
    count(*) AS num_orders,
    count(DISTINCT date_of_invoice::DATE) AS order_days,
    ${finite_sales} AS total_revenue,
    avg(pause) FILTER (pause > 0) AS usual_days,
    (DATE '2026-01-01' - max(date_of_invoice)::DATE)::INT AS silent_days
FROM orders
GROUP BY fkid_customer
HAVING order_days >= 5 AND silent_days > 3 * usual_days
