WITH delays AS (
    SELECT *,
        epoch_us(received_at) - epoch_us(date_of_invoice) AS delay,
        delay > 86400000000 AS late,
        date_trunc('month', date_of_invoice) AS sold_in
    FROM (${typed_invoices})
)
SELECT
    received_at::DATE AS received_day,
    count(*) AS row_count,
    count(*) - count(delay) AS unknown_rows,
    count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (late) AS late_rows,
    max(delay // 3600000000) FILTER (late) AS max_delay_hours,
    count(DISTINCT sold_in) FILTER (late AND sold_in < date_trunc('month', received_at))
        AS months_reopened
FROM delays
GROUP BY ALL
