WITH invoices AS (
    SELECT true AS is_new, * FROM preprocessed_invoices
    UNION ALL
    SELECT false, * FROM processed_invoices
), cells AS (
    SELECT is_new, column_name, value
    FROM (SELECT * REPLACE (order_priority::VARCHAR AS order_priority) FROM invoices)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            category, country, payment_method, slaes_channel, shipment_provider,
            warehouse_location, order_priority
        )
    )
    UNION ALL
    SELECT is_new, column_name, CASE
        WHEN NOT isfinite(amount) THEN 'not finite'
        WHEN amount = 0 THEN 'zero'
        ELSE sign(amount) || ' ' || floor(round(log2(abs(amount::DOUBLE)), 6))::INT
    END
    FROM (SELECT * REPLACE (quantity::DOUBLE AS quantity) FROM invoices)
    UNPIVOT INCLUDE NULLS (
        amount FOR column_name IN (quantity, unity_price, percentage_discount, shipping_cost)
    )
), shares AS (
    SELECT
        column_name,
        value,
        count(*) FILTER (is_new) / (SELECT nullif(count(*), 0) FROM preprocessed_invoices) AS new,
        count(*) FILTER (NOT is_new) / (SELECT nullif(count(*), 0) FROM processed_invoices) AS old
    FROM cells
    GROUP BY column_name, value
)
SELECT
    column_name,
    sum(new * (value IS NULL)::INT) AS delivery_null_share,
    sum(old * (value IS NULL)::INT) AS published_null_share,
    count(*) FILTER (old = 0) AS new_values,
    sum(abs(new - old)) / 2 AS drift,
    round(drift, 6) > 0.1 AS is_suspect
FROM shares
GROUP BY column_name
