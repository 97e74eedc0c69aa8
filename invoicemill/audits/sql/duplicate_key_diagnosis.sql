WITH repeated AS (
    SELECT
        pkid_invoice,
        count(*) AS row_count,
        count(DISTINCT line) AS distinct_rows,
        count(DISTINCT [COLUMNS(* EXCLUDE (pkid_invoice))])
    FROM preprocessed_invoices AS line
    WHERE pkid_invoice IS NOT NULL
    GROUP BY pkid_invoice
    HAVING row_count > 1
), columns AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE preprocessed_invoices)
), differing AS (
    SELECT pkid_invoice, string_agg(column_name, ',' ORDER BY place) AS names
    FROM (UNPIVOT repeated ON COLUMNS(* EXCLUDE (pkid_invoice)) INTO NAME column_name VALUE n)
    JOIN columns USING (column_name)
    WHERE n > 1
    GROUP BY ALL
)
SELECT
    pkid_invoice,
    row_count,
    distinct_rows,
    CASE
        WHEN distinct_rows = 1 THEN 'resent'
        WHEN fkid_customer > 1 OR date_of_invoice > 1 THEN 'reused_number'
        WHEN product_sku = distinct_rows THEN 'multi_line'
        ELSE 'conflicting'
    END AS diagnosis,
    coalesce(names, '') AS differing_columns
FROM repeated LEFT JOIN differing USING (pkid_invoice)
