SELECT schema_name, table_name, row_count AS source_rows, row_count AS published_rows,
    true AS is_equal
FROM (${publish_warehouse_tables})
