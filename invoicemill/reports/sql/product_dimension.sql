WITH counted AS (
    SELECT *,
        count(product_description) OVER (PARTITION BY product_sku, product_description) AS texts,
        count(category) OVER (PARTITION BY product_sku, category) AS labels
    FROM processed_invoices
    WHERE product_sku IS NOT NULL
)
SELECT
    product_sku,
    first(product_description ORDER BY texts DESC, product_description) AS product_description,
    first(category ORDER BY labels DESC, category) AS category,
    count(DISTINCT product_description) AS description_count,
    count(DISTINCT category) AS category_count,
    min(date_of_invoice) AS first_sold,
    max(date_of_invoice) AS last_sold,
    first(unity_price ORDER BY date_of_invoice DESC, pkid_invoice DESC)
        FILTER (date_of_invoice IS NOT NULL AND unity_price IS NOT NULL) AS latest_price
FROM counted
GROUP BY product_sku
