WITH yearly AS (
    SELECT category, product_sku, year(date_of_invoice)::INT AS year,
        sum(quantity) AS units, sum(unity_price::DOUBLE * quantity) AS sales
    FROM processed_invoices
    WHERE date_of_invoice IS NOT NULL AND quantity > 0 AND isfinite(unity_price)
    GROUP BY ALL
)
SELECT
    coalesce(now.category, earlier.category) AS category,
    coalesce(now.year, earlier.year + 1) AS year,
    coalesce(sum(earlier.sales), 0) AS sales_before,
    coalesce(sum((now.units - earlier.units) * (earlier.sales / earlier.units)), 0)
        AS volume_effect,
    coalesce(sum((now.sales / now.units - earlier.sales / earlier.units) * now.units), 0)
        AS price_effect,
    coalesce(sum(now.sales) FILTER (earlier.units IS NULL), 0) AS new_products_effect,
    coalesce(sum(-earlier.sales) FILTER (now.units IS NULL), 0) AS lost_products_effect,
    coalesce(sum(now.sales), 0) AS sales_now
FROM yearly now FULL JOIN yearly earlier
    ON now.category IS NOT DISTINCT FROM earlier.category
    AND now.product_sku IS NOT DISTINCT FROM earlier.product_sku AND now.year = earlier.year + 1
WHERE coalesce(now.year, earlier.year + 1)
    BETWEEN (SELECT min(year) + 1 FROM yearly) AND (SELECT max(year) FROM yearly)
GROUP BY 1, 2
