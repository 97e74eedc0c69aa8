SELECT
    column_name,
    key_value,
    count(*) AS estimated_rows,
    (SELECT count(*) FROM bronze_invoices) AS total_rows
FROM bronze_invoices UNPIVOT (key_value FOR column_name IN (invoiceno, stockcode, customerid))
WHERE key_value <> ''
GROUP BY column_name, key_value
HAVING 500 * count(*) >= (SELECT count(*) FROM bronze_invoices)
