WITH ranges AS (
    SELECT product_sku,
        quantile_cont(unity_price::DOUBLE, 0.25) AS q1,
        quantile_cont(unity_price::DOUBLE, 0.75) AS q3
    FROM processed_invoices WHERE isfinite(unity_price)
    GROUP BY product_sku HAVING count(*) >= 8
)
SELECT pkid_invoice, product_sku, unity_price, q1, q3,
    CASE
        WHEN unity_price::DOUBLE < q1 - 3 * (q3 - q1) THEN 'low'
        WHEN unity_price::DOUBLE > q3 + 3 * (q3 - q1) THEN 'high'
    END AS side
FROM preprocessed_invoices JOIN ranges USING (product_sku)
WHERE isfinite(unity_price) AND side IS NOT NULL
