-- The raw columns of each data line of the accepted files.
WITH lines AS (
    SELECT file_id, line_no, place, [
        nullif(
            if(
                regexp_full_match(field, '"([^"\\]|\\.)*("|\\?)'),
                regexp_replace(
                    regexp_extract(field, '^"((?:[^"\\]|\\.|\\$)*)', 1), '\\(["\\])', '\1', 'g'
                ),
                field
            ),
            ''
        )
        FOR field IN fields
    ] AS cells
    FROM (${csv_line_fields})
), headers AS (
    SELECT file_id, [lower(cell) FOR cell IN cells] AS names
    FROM lines SEMI JOIN (FROM (${csv_schema_check}) WHERE accepted) USING (file_id)
    WHERE place = 1
)
SELECT
    file_id,
    line_no,
    cells[list_position(names, 'invoiceno')] AS invoiceno,
    cells[list_position(names, 'stockcode')] AS stockcode,
    cells[list_position(names, 'description')] AS description,
    cells[list_position(names, 'category')] AS category,
    cells[list_position(names, 'quantity')] AS quantity,
    cells[list_position(names, 'invoicedate')] AS invoicedate,
    cells[list_position(names, 'unitprice')] AS unitprice,
    cells[list_position(names, 'customerid')] AS customerid,
    cells[list_position(names, 'country')] AS country,
    cells[list_position(names, 'discount')] AS discount,
    cells[list_position(names, 'paymentmethod')] AS paymentmethod,
    cells[list_position(names, 'shippingcost')] AS shippingcost,
    cells[list_position(names, 'saleschannel')] AS saleschannel,
    cells[list_position(names, 'returnstatus')] AS returnstatus,
    cells[list_position(names, 'shipmentprovider')] AS shipmentprovider,
    cells[list_position(names, 'warehouselocation')] AS warehouselocation,
    cells[list_position(names, 'orderpriority')] AS orderpriority
FROM lines JOIN headers USING (file_id)
WHERE place > 1
