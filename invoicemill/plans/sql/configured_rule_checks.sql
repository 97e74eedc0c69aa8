WITH numbered AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        {
            'type': typeof(COLUMNS(*)),
            'text': COLUMNS(*)::VARCHAR,
            'number': try_cast(COLUMNS(*) AS DOUBLE)
        }
    FROM preprocessed_invoices
), cells AS (
    UNPIVOT numbered ON COLUMNS(* EXCLUDE (row_id)) INTO NAME target_column VALUE cell
), rules AS (
    SELECT quality_rules.* REPLACE (nullif(min_value, 'NaN') AS min_value), coalesce(
        CASE
            WHEN check_kind = 'not_null' THEN column_type IS NOT NULL
            WHEN check_kind = 'range' THEN column_type IN ('INTEGER', 'FLOAT', 'DOUBLE')
            WHEN check_kind IN ('length', 'allowed') THEN column_type = 'VARCHAR'
        END, false) AS applicable
    FROM quality_rules
    LEFT JOIN (DESCRIBE preprocessed_invoices) ON column_name = target_column
), violations AS (
    SELECT rule_id, row_id, NOT bool_or(rejects IS TRUE) OVER (PARTITION BY row_id) AS kept
    FROM rules JOIN cells USING (target_column)
    WHERE applicable AND CASE check_kind
        WHEN 'not_null' THEN cell.text IS NULL
        WHEN 'range' THEN isnan(cell.number) OR cell.number < min_value OR cell.number > max_value
        WHEN 'length' THEN length(cell.text) < min_value OR length(cell.text) > max_value
        ELSE cell.text IS NOT NULL AND list_contains(allowed_values, cell.text) IS NOT TRUE
    END
)
SELECT
    rule_id,
    applicable,
    count(row_id) AS violating_rows,
    count(row_id) FILTER (kept) AS violating_kept_rows
FROM rules LEFT JOIN violations USING (rule_id)
GROUP BY ALL
