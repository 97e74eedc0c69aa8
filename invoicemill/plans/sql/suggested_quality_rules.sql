WITH columns AS (
    SELECT row_number() OVER () AS column_no, column_name AS target_column, column_type
    FROM (DESCRIBE processed_invoices)
), cells AS (
    SELECT *, CASE column_type
        WHEN 'VARCHAR' THEN length(text)
        WHEN 'FLOAT' THEN round_even(text::FLOAT::DOUBLE * 100, 0) / 100
        WHEN 'DOUBLE' THEN round_even(text::DOUBLE * 100, 0) / 100
        WHEN 'INTEGER' THEN text::DOUBLE
        ELSE 0 * length(text)
    END AS measure
    FROM (SELECT COLUMNS(*)::VARCHAR FROM processed_invoices)
        UNPIVOT (text FOR target_column IN (COLUMNS(*)))
        JOIN columns USING (target_column)
), bounds AS (
    SELECT target_column, column_type, count(*) AS filled,
        quantile_cont(measure, 0.001::DOUBLE) AS min_value,
        quantile_cont(measure, 0.999::DOUBLE) AS max_value
    FROM cells WHERE isfinite(measure) GROUP BY ALL
), labels AS (
    SELECT target_column, text, count(*) AS copies,
        copies >= 0.01::DOUBLE * (SELECT count(*) FROM processed_invoices) AS is_usual
    FROM cells
    WHERE target_column IN (
        'category', 'country', 'payment_method', 'slaes_channel', 'shipment_provider',
        'warehouse_location'
    )
    GROUP BY target_column, text
), rules AS (
    SELECT target_column, 'not_null' AS check_kind
    FROM bounds WHERE filled = (SELECT count(*) FROM processed_invoices)
    UNION ALL BY NAME
    SELECT target_column, if(column_type = 'VARCHAR', 'length', 'range') AS check_kind,
        min_value, max_value
    FROM bounds WHERE column_type IN ('VARCHAR', 'FLOAT', 'DOUBLE', 'INTEGER')
    UNION ALL BY NAME
    SELECT target_column, 'allowed' AS check_kind,
        list(text ORDER BY text) FILTER (is_usual) AS allowed_values
    FROM labels GROUP BY target_column
    HAVING sum(copies) FILTER (is_usual) / sum(copies) >= 0.9
)
SELECT
    column_no * 10 + list_position(['not_null', 'range', 'length', 'allowed'], check_kind)
        AS rule_id,
    target_column || '_' || check_kind AS rule_name,
    target_column, check_kind, min_value, max_value, allowed_values, false AS rejects
FROM rules JOIN columns USING (target_column)
