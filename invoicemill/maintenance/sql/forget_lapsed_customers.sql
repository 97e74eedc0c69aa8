SELECT * REPLACE (
    if(
        fkid_customer IS NOT NULL AND max(date_of_invoice) OVER (PARTITION BY fkid_customer)
            < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 730 DAYS,
        NULL,
        fkid_customer
    ) AS fkid_customer
)
FROM processed_invoices
