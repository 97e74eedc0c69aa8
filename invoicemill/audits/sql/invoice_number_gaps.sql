WITH numbers AS (
    SELECT DISTINCT try_cast(invoiceno AS BIGINT) AS number
    FROM bronze_invoices
    WHERE regexp_full_match(invoiceno, ' *[0-9]{1,18} *')
)
SELECT
    number + 1 AS gap_start,
    lead(number) OVER (ORDER BY number) - 1 AS gap_end,
    gap_end - number AS missing_count
FROM numbers
WHERE number > 0
QUALIFY missing_count > 0
