SELECT
    pkid_invoice,
    fkid_customer,
    product_sku,
    date_of_invoice,
    lag(pkid_invoice) OVER series AS previous_invoice,
    lag(date_of_invoice) OVER series AS previous_date
FROM processed_invoices
WHERE fkid_customer IS NOT NULL AND product_sku IS NOT NULL AND quantity IS NOT NULL
    AND unity_price IS NOT NULL AND date_of_invoice IS NOT NULL
WINDOW series AS (
    PARTITION BY fkid_customer, product_sku, quantity, unity_price
    ORDER BY date_of_invoice, pkid_invoice
)
QUALIFY date_of_invoice <= previous_date + INTERVAL 10 MINUTES
