WITH RECURSIVE ties AS (
    SELECT DISTINCT product_sku, lower(trim(product_description, ' ')) AS text
    FROM processed_invoices
    WHERE product_sku IS NOT NULL AND text <> ''
), reached AS (
    SELECT product_sku, product_sku AS other FROM (${product_sales})
    UNION
    SELECT reached.product_sku, there.product_sku
    FROM reached
    JOIN ties AS here ON here.product_sku = reached.other
    JOIN ties AS there USING (text)
)
SELECT
    product_sku,
    min(other) AS group_sku,
    count(*) AS group_size,
    sum(total_sales) AS group_sales
FROM reached JOIN (${product_sales}) AS sales(other, total_sales) USING (other)
GROUP BY ALL
