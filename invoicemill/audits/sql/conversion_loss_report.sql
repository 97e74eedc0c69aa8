-- The raw row travels through typing in the place of received_at.
WITH raw AS (
    SELECT * REPLACE (original AS received_at) FROM bronze_invoices AS original
), typed AS (
    WITH bronze_invoices AS (FROM raw)
    SELECT * RENAME (received_at AS raw) FROM (${typed_invoices})
), lost AS (
    SELECT
        if(quantity IS NULL, raw.quantity, NULL) AS quantity,
        if(date_of_invoice IS NULL, raw.invoicedate, NULL) AS invoicedate,
        if(unity_price IS NULL, raw.unitprice, NULL) AS unitprice,
        if(percentage_discount IS NULL, raw.discount, NULL) AS discount,
        if(shipping_cost IS NULL, raw.shippingcost, NULL) AS shippingcost,
        if(is_returned IS NULL, raw.returnstatus, NULL) AS returnstatus,
        if(order_priority = -1, raw.orderpriority, NULL) AS orderpriority
    FROM typed
)
SELECT column_name, raw_value, count(*) AS row_count
FROM lost UNPIVOT (raw_value FOR column_name IN (COLUMNS(*)))
WHERE raw_value <> ''
GROUP BY ALL
