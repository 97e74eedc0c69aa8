WITH lines AS (${csv_line_fields})
SELECT
    file_id,
    line.line_no,
    CASE
        WHEN line.line_text = header.line_text THEN 'repeated_header'
        WHEN regexp_full_match(line.fields[-1], '"([^"\\]|\\.)*\\?') THEN 'open_quote'
        WHEN len(line.fields) < len(header.fields) THEN 'too_few_fields'
        WHEN len(line.fields) > len(header.fields) THEN 'too_many_fields'
    END AS problem,
    len(line.fields)::INT AS field_count,
    len(header.fields)::INT AS expected_count,
    line.line_text
FROM lines AS line JOIN lines AS header USING (file_id)
WHERE header.place = 1 AND line.place > 1 AND problem IS NOT NULL
