SELECT
    product_sku,
    count(*) AS all_rows,
    count(*) FILTER (is_returned) AS all_returns,
    all_returns / all_rows AS all_rate,
    count(*) FILTER (passes) AS valid_rows,
    count(*) FILTER (passes AND is_returned) AS valid_returns,
    valid_returns / nullif(valid_rows, 0) AS valid_rate
FROM (SELECT *, ${is_valid} AS passes FROM preprocessed_invoices)
GROUP BY product_sku
