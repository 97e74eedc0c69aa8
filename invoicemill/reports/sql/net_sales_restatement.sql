WITH amounts AS (
    SELECT *,
        unity_price::DOUBLE * quantity AS gross,
        percentage_discount::DOUBLE AS discount,
        shipping_cost::DOUBLE AS shipping,
        (quantity IS NOT NULL AND isfinite(unity_price) AND isfinite(percentage_discount)
            AND isfinite(shipping_cost) AND isfinite(total_cost_invoice)) IS TRUE AS priced
    FROM processed_invoices
)
SELECT
    year(date_of_invoice)::INT AS year,
    month(date_of_invoice)::INT AS month,
    category,
    count(*) FILTER (priced) AS priced_rows,
    count(*) FILTER (NOT priced) AS skipped_rows,
    sum(if(priced, gross, 0)) AS gross_sales,
    sum(if(priced, gross * (1 - discount) + shipping, 0)) AS net_sales,
    sum(if(priced, total_cost_invoice, 0)) AS reported_sales,
    count(*) FILTER (priced AND abs(total_cost_invoice - (gross * discount + shipping)) > 0.01)
        AS mismatched_rows
FROM amounts
GROUP BY ALL
