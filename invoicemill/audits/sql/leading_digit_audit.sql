WITH amounts AS (
    SELECT
        warehouse_location,
        unity_price::DOUBLE * quantity AS gross,
        unnest(range(1, 10)) AS digit
    FROM processed_invoices
    WHERE gross > 0 AND isfinite(gross)
), digits AS (
    SELECT
        warehouse_location,
        digit,
        count(*) AS orders,
        count(*) FILTER (printf('%.12e', gross * (1 + 6.1e-8)) ^@ digit::VARCHAR) / orders
            - log10(1 + 1 / digit) AS excess
    FROM amounts
    GROUP BY warehouse_location, digit
)
SELECT
    warehouse_location,
    orders AS num_orders,
    avg(abs(excess)) AS deviation,
    arg_max(digit, excess)::INT AS most_overused_digit,
    CASE
        WHEN orders < 300 THEN NULL
        WHEN deviation <= 0.006 THEN 'close'
        WHEN deviation <= 0.012 THEN 'acceptable'
        WHEN deviation <= 0.015 THEN 'marginal'
        ELSE 'nonconforming'
    END AS conformity
FROM digits
GROUP BY warehouse_location, orders
