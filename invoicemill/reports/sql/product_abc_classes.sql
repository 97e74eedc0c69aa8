SELECT *,
    row_number() OVER ranking AS sales_rank,
    sum(total_sales) OVER ranking / sum(total_sales) OVER () AS cumulative_share,
    CASE
        WHEN cumulative_share - total_sales / sum(total_sales) OVER () < 0.8 THEN 'A'
        WHEN cumulative_share - total_sales / sum(total_sales) OVER () < 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (${product_sales})
WHERE total_sales > 0
WINDOW ranking AS (ORDER BY round(total_sales, 6) DESC, product_sku)
