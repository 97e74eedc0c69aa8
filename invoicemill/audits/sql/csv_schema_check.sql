WITH expected AS (
    SELECT column_name AS name FROM (DESCRIBE bronze_invoices) WHERE column_name <> 'received_at'
), files AS (
    SELECT
        file_id,
        (SELECT list(name ORDER BY name) FROM expected) AS expected,
        [
            lower(regexp_replace(field, '^"(.*)"$', '\1'))
            FOR field IN coalesce(arg_min(fields, place), [])
        ] AS names,
        count(*) FILTER (place > 1) AS data_lines
    FROM (SELECT DISTINCT file_id FROM bronze_csv_lines)
    LEFT JOIN (${csv_line_fields}) USING (file_id)
    GROUP BY file_id
), drift AS (
    SELECT *,
        [name FOR name IN expected IF name NOT IN names] AS missing,
        list_sort(list_distinct([name FOR name IN names IF name <> '' AND name NOT IN expected]))
            AS unexpected,
        [name FOR name IN expected IF len([other FOR other IN names IF other = name]) > 1]
            AS repeated
    FROM files
)
SELECT
    file_id,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(unexpected, ','), '') AS unexpected_columns,
    coalesce(array_to_string(repeated, ','), '') AS repeated_columns,
    len(missing) + len(repeated) = 0 AS accepted,
    data_lines
FROM drift
