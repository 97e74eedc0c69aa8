-- The lines with content, their place in their file from 1, and their fields as written.
SELECT *,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place,
    regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.|\\$)*(?:"[^,]*|$)|[^,]*)', 1) AS fields
FROM bronze_csv_lines
WHERE trim(line_text, ' ') <> ''
