SELECT
    pkid_invoice,
    product_sku,
    unity_price,
    quantile_cont(unity_price::DOUBLE, 0.25) OVER product AS q1,
    quantile_cont(unity_price::DOUBLE, 0.75) OVER product AS q3,
    CASE
        WHEN unity_price::DOUBLE < q1 - 3 * (q3 - q1) THEN 'low'
        WHEN unity_price::DOUBLE > q3 + 3 * (q3 - q1) THEN 'high'
    END AS side
FROM processed_invoices
WHERE product_sku IS NOT NULL AND isfinite(unity_price)
WINDOW product AS (PARTITION BY product_sku)
QUALIFY side IS NOT NULL AND count(*) OVER product >= 8
