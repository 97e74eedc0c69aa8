WITH losses AS (
    SELECT *, lower(trim(raw_value, ' ')) AS text FROM (${conversion_loss_report})
), parts AS (
    SELECT *,
        regexp_extract(
            text, '^(\d\d?)/(\d\d?)/(\d{4})( \d\d?:\d\d(?::\d\d)?)?$',
            ['month', 'day', 'year', 'time']
        ) AS dated,
        concat_ws('-', dated['year'], dated['month'], dated['day']) || dated['time'] AS reordered
    FROM losses
)
SELECT
    column_name,
    raw_value,
    CASE column_name
        WHEN 'quantity' THEN CASE
            WHEN try_cast(regexp_extract(text, '^(-?\d+) *(pcs?|pieces?|units?)$', 1) AS INT)
                IS NOT NULL THEN regexp_extract(text, '-?\d+')
        END
        WHEN 'invoicedate' THEN if(try_cast(reordered AS TIMESTAMP) IS NULL, NULL, reordered)
        WHEN 'discount' THEN CASE
            WHEN text = 'none' THEN '0'
            WHEN regexp_full_match(text, '-?\d+(\.\d+)? *%')
                THEN rtrim(text, ' %') || 'e-2'
        END
        WHEN 'returnstatus' THEN MAP {'returned': 'Returned', 'not returned': 'Not Returned'}[text]
        WHEN 'orderpriority' THEN MAP {'low': 'Low', 'medium': 'Medium', 'high': 'High'}[text]
        ELSE CASE
            WHEN text = 'free' AND column_name = 'shippingcost' THEN '0'
            WHEN regexp_full_match(text, '-?[$€£]?\d+(\.\d+|,\d\d?)?')
                THEN translate(text, ',$€£', '.')
        END
    END AS mended_value,
    row_count
FROM parts
