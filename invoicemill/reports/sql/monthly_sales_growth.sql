WITH monthly AS (
    SELECT category, date_trunc('month', date_of_invoice) AS period, ${finite_sales} AS sales
    FROM processed_invoices
    WHERE date_of_invoice IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.category,
    year(this.period)::INT AS year,
    month(this.period)::INT AS month,
    this.sales AS monthly_sales,
    this.sales / nullif(month_before.sales, 0) AS month_ratio,
    this.sales / nullif(year_before.sales, 0) AS year_ratio,
    sum(this.sales) OVER (PARTITION BY this.category, year ORDER BY month) AS year_to_date
FROM monthly AS this
LEFT JOIN monthly AS month_before
    ON month_before.category IS NOT DISTINCT FROM this.category
    AND month_before.period = this.period - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_before
    ON year_before.category IS NOT DISTINCT FROM this.category
    AND year_before.period = this.period - INTERVAL 1 YEAR
