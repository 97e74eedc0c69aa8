-- The raw rows in their proper types, followed by received_at.
WITH texts AS (
    SELECT nullif(COLUMNS(* EXCLUDE (received_at)), ''), received_at FROM bronze_invoices
), parts AS (
    SELECT *,
        regexp_extract(
            regexp_replace(trim(invoicedate), '^T?(\d\d?:)', '2026-01-01 \1'),
            '^(\d{4})(?:-(\d\d?)(?:-(\d\d?)'
                || '(?:[ T](\d\d?:\d\d?)(?:(:\d\d?(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?)?)?)?)?$',
            ['year', 'month', 'day', 'time', 'seconds', 'zone']
        ) AS dated,
        [
            regexp_extract(
                trim(text),
                '^([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN$|Infinity$))[dDfF]?$',
                1
            )
            FOR text IN [unitprice, quantity, discount, shippingcost]
        ] AS numbers
    FROM texts
)
SELECT
    invoiceno AS pkid_invoice,
    stockcode AS product_sku,
    description AS product_description,
    category,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(trunc(try_cast(quantity AS DOUBLE)) AS INT)
        WHEN trim(quantity) IN ('.', '+.', '-.') THEN 0 END AS quantity,
    try_cast(
        dated.year
        || '-' || coalesce(nullif(dated.month, ''), '1')
        || '-' || coalesce(nullif(dated.day, ''), '1')
        || ' ' || nullif(coalesce(nullif(dated.time, ''), '00:00'), '24:00')
        || coalesce(nullif(dated.seconds, ''), ':00')
        || coalesce(nullif(dated.zone, ''), 'Z')
        AS TIMESTAMPTZ
    ) AS date_of_invoice,
    try_cast(numbers[1] AS FLOAT) AS unity_price,
    customerid AS fkid_customer,
    country,
    try_cast(numbers[3] AS FLOAT) AS percentage_discount,
    paymentmethod AS payment_method,
    try_cast(numbers[4] AS FLOAT) AS shipping_cost,
    saleschannel AS slaes_channel,
    CASE returnstatus WHEN 'Returned' THEN true WHEN 'Not Returned' THEN false END AS is_returned,
    shipmentprovider AS shipment_provider,
    warehouselocation AS warehouse_location,
    coalesce(list_position(['Low', 'Medium', 'High'], orderpriority), -1) AS order_priority,
    try_cast(numbers[1] AS DOUBLE) * try_cast(numbers[2] AS DOUBLE) * try_cast(numbers[3] AS DOUBLE)
        + try_cast(numbers[4] AS DOUBLE) AS total_cost_invoice,
    received_at
FROM parts
