WITH shares AS (
    SELECT
        column_name,
        date_trunc('month', date_of_invoice) AS period,
        [value] AS value,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, period) AS share
    FROM processed_invoices
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN
        (category, country, payment_method, slaes_channel, shipment_provider)
    )
    WHERE date_of_invoice IS NOT NULL
    GROUP BY 1, 2, 3
), earlier AS (
    SELECT column_name, period + INTERVAL 1 MONTH AS period, value, share AS share_before
    FROM shares
)
SELECT
    column_name,
    year(period)::INT AS year,
    month(period)::INT AS month,
    sum(abs(coalesce(share, 0) - coalesce(share_before, 0))) / 2 AS drift,
    count(*) FILTER (share_before IS NULL) AS new_values,
    count(*) FILTER (share IS NULL) AS lost_values
FROM shares FULL JOIN earlier USING (column_name, period, value)
GROUP BY ALL
HAVING count(share) > 0 AND count(share_before) > 0
