SELECT
    column_name,
    raw_value,
    first(raw_value) OVER (
        PARTITION BY column_name, lower(nfc_normalize(trim(raw_value, ' ')))
        ORDER BY count(*) DESC, raw_value
    ) AS standard_value,
    count(*) AS row_count
FROM processed_invoices
UNPIVOT (
    raw_value FOR column_name IN
    (category, country, payment_method, slaes_channel, shipment_provider, warehouse_location)
)
GROUP BY column_name, raw_value
