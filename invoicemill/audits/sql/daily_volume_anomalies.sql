WITH calendar AS (
    SELECT unnest(
        generate_series(min(date_of_invoice)::DATE, max(date_of_invoice)::DATE, INTERVAL 1 DAY)
    )::DATE AS invoice_day
    FROM processed_invoices
), days AS (
    SELECT invoice_day, count(date_of_invoice) AS num_orders, ${finite_sales} AS day_sales
    FROM calendar LEFT JOIN processed_invoices ON invoice_day = date_of_invoice::DATE
    GROUP BY ALL
)
SELECT *,
    CASE WHEN count(*) OVER earlier = 28 THEN sum(num_orders) OVER earlier / 28 END AS baseline,
    CASE
        WHEN baseline IS NULL THEN NULL
        WHEN num_orders > 2 * baseline THEN 'surge'
        WHEN num_orders < baseline / 2 THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM days
WINDOW earlier AS (ORDER BY invoice_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
