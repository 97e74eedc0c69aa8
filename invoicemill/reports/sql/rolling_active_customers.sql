WITH orders AS (
    SELECT DISTINCT fkid_customer, date_of_invoice::DATE AS day FROM processed_invoices
    WHERE fkid_customer IS NOT NULL AND day <= DATE '2026-01-01'
), calendar AS (
    SELECT unnest(generate_series(min(day), DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS report_day
    FROM orders
)
SELECT
    report_day,
    count(DISTINCT fkid_customer) FILTER (report_day - day < 1) AS active_1_days,
    count(DISTINCT fkid_customer) FILTER (report_day - day < 7) AS active_7_days,
    count(DISTINCT fkid_customer) AS active_30_days
FROM calendar LEFT JOIN orders ON day BETWEEN report_day - 29 AND report_day
GROUP BY report_day
