WITH prices AS (
    SELECT
        category,
        product_sku,
        date_trunc('month', date_of_invoice) AS period,
        ln(median(unity_price::DOUBLE)) AS log_price
    FROM processed_invoices
    WHERE product_sku IS NOT NULL AND date_of_invoice IS NOT NULL
        AND isfinite(unity_price) AND unity_price > 0
    GROUP BY ALL
), months AS (
    SELECT
        this.category,
        this.period,
        count(earlier.log_price) AS matched_products,
        avg(this.log_price - earlier.log_price) AS change
    FROM prices AS this
    LEFT JOIN prices AS earlier
        ON earlier.category IS NOT DISTINCT FROM this.category
        AND earlier.product_sku = this.product_sku
        AND earlier.period = this.period - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT
    category,
    year(period)::INT AS year,
    month(period)::INT AS month,
    matched_products,
    exp(change) AS price_ratio,
    100 * product(coalesce(exp(change), 1)) OVER (PARTITION BY category ORDER BY period)
        AS price_index
FROM months
