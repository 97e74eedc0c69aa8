WITH orders AS (
    SELECT *,
        date_trunc('month', min(date_of_invoice) OVER (PARTITION BY fkid_customer))::DATE
            AS cohort_month
    FROM processed_invoices
    WHERE fkid_customer IS NOT NULL AND date_of_invoice IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT fkid_customer) AS cohort_size FROM orders GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, date_of_invoice::DATE)::INT AS months_since,
    count(DISTINCT fkid_customer) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    ${finite_sales} AS revenue
FROM orders JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
