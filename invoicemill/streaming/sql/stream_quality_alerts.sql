WITH spans AS (
    SELECT *,
        time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(unnest([0, 6, 12, 18])) AS span_start
    FROM (${typed_invoices})
    WHERE received_at IS NOT NULL
)
SELECT
    span_start,
    count(*) AS row_count,
    count(*) - count(pkid_invoice) AS missing_keys,
    count(*) - count(fkid_customer) AS missing_customers,
    count(*) FILTER (
        percentage_discount < 0 OR percentage_discount > 1 OR isnan(percentage_discount)
    ) AS wrong_discounts,
    row_count >= 10 AND 4 * greatest(missing_keys, missing_customers, wrong_discounts) >= row_count
        AS is_alert
FROM spans
GROUP BY span_start
