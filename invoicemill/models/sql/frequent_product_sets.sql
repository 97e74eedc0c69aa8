WITH RECURSIVE lines AS (
    SELECT *
    FROM (
        SELECT DISTINCT (pkid_invoice, date_of_invoice) AS basket, product_sku
        FROM preprocessed_invoices
        WHERE pkid_invoice IS NOT NULL AND date_of_invoice IS NOT NULL AND product_sku IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY basket) > 1
), subsets AS (
    SELECT basket, [product_sku] AS products FROM lines
    UNION ALL
    SELECT basket, products || [product_sku]
    FROM subsets JOIN lines USING (basket)
    WHERE product_sku > products[-1] AND len(products) < 4
)
SELECT
    products,
    len(products)::INT AS set_size,
    count(*) AS baskets,
    count(*) / (SELECT count(DISTINCT basket) FROM lines) AS support
FROM subsets
GROUP BY products
HAVING set_size > 1 AND baskets >= 3 AND support >= 0.0005
