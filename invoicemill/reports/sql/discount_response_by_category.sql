SELECT
    category,
    count(*) AS num_orders,
    avg(percentage_discount::DOUBLE) AS mean_discount,
    avg(quantity) AS mean_quantity,
    CASE WHEN count(*) >= 30 AND count(DISTINCT percentage_discount) > 1
        THEN regr_slope(quantity, percentage_discount::DOUBLE) END AS slope
FROM processed_invoices
WHERE quantity IS NOT NULL AND percentage_discount BETWEEN 0 AND 1
GROUP BY ALL
