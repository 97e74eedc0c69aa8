WITH numbered AS (
    SELECT
        pkid_invoice,
        date_of_invoice,
        regexp_replace(pkid_invoice, '[0-9]+', '0', 'g') AS series,
        ltrim(regexp_replace(pkid_invoice, '[^0-9]+', '', 'g'), '0') AS digits
    FROM processed_invoices
    WHERE date_of_invoice IS NOT NULL
), surrounded AS (
    SELECT *, list_sort(list(date_of_invoice::DATE) OVER (
        PARTITION BY series ORDER BY length(digits), digits, pkid_invoice
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
    )) AS days
    FROM numbered
)
SELECT
    pkid_invoice,
    date_of_invoice,
    CASE WHEN len(days) >= 3 THEN days[(len(days) + 1) // 2] END AS expected_day,
    (date_of_invoice::DATE - expected_day)::INT AS days_off
FROM surrounded
WHERE days_off IS NULL OR abs(days_off) > 30
