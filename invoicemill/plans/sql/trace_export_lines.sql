WITH bronze_invoices AS (
    -- Typing carries this column along.
    SELECT * EXCLUDE (file_id, line_no), {file_id: file_id, line_no: line_no} AS received_at
    FROM (${csv_records})
), preprocessed_invoices AS (
    SELECT * EXCLUDE (received_at), received_at.file_id, received_at.line_no
    FROM (${typed_invoices})
)
SELECT
    file_id,
    line_no,
    CASE
        WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
        WHEN NOT accepted THEN 'refused_file'
        WHEN broken IS NULL THEN 'header'
        WHEN broken[1] <> 'null_rows' THEN 'rejected'
        ELSE 'loaded'
    END AS fate,
    pkid_invoice,
    total_cost_invoice,
    if(len(broken) = 0, '', array_to_string(broken, ',')) AS reasons
FROM bronze_csv_lines
JOIN (${csv_schema_check}) USING (file_id)
LEFT JOIN (${flagged_invoices}) USING (file_id, line_no)
