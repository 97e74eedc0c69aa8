WITH orders AS (
    SELECT fkid_customer, date_of_invoice, pkid_invoice, total_cost_invoice,
        lower(nfc_normalize(trim(country, ' '))) AS country
    FROM processed_invoices
    WHERE fkid_customer IS NOT NULL AND date_of_invoice IS NOT NULL AND trim(country, ' ') <> ''
), marked AS (
    SELECT *,
        country IS DISTINCT FROM lag(country) OVER (
            PARTITION BY fkid_customer ORDER BY date_of_invoice, pkid_invoice
        ) AS begins
    FROM orders
), numbered AS (
    SELECT *,
        count(*) FILTER (begins) OVER (
            PARTITION BY fkid_customer ORDER BY date_of_invoice, pkid_invoice
        ) AS period_no
    FROM marked
)
SELECT
    fkid_customer,
    period_no,
    country,
    min(date_of_invoice) AS valid_from,
    lead(min(date_of_invoice)) OVER periods AS valid_to,
    lead(period_no) OVER periods IS NULL AS is_current,
    count(*) AS num_orders,
    coalesce(sum(total_cost_invoice) FILTER (isfinite(total_cost_invoice)), 0) AS revenue
FROM numbered
GROUP BY fkid_customer, period_no, country
WINDOW periods AS (PARTITION BY fkid_customer ORDER BY period_no)
