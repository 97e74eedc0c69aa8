WITH RECURSIVE clipped AS (
    SELECT product_sku, count(*) AS all_rows, 0 AS passes, list(unity_price::DOUBLE) AS prices
    FROM processed_invoices
    WHERE product_sku IS NOT NULL AND isfinite(unity_price)
    GROUP BY product_sku
    UNION ALL
    SELECT product_sku, all_rows, passes + 1, kept
    FROM (
        SELECT *, [price FOR price IN prices IF abs(price - mean) <= 3 * deviation + 0.001] AS kept
        FROM (SELECT *, list_avg(prices) AS mean, list_stddev_pop(prices) AS deviation FROM clipped)
    )
    WHERE len(kept) < len(prices)
)
SELECT
    product_sku,
    len(prices) AS kept_rows,
    all_rows - len(prices) AS removed_rows,
    passes AS rounds,
    list_avg(prices) AS mean_price,
    list_min(prices) AS low_price,
    list_max(prices) AS high_price
FROM clipped
QUALIFY passes = max(passes) OVER (PARTITION BY product_sku)
