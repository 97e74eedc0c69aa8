SELECT
    concat_ws(
        ',',
        if(grouping(year) = 0, 'year', NULL),
        if(grouping(category) = 0, 'category', NULL),
        if(grouping(country) = 0, 'country', NULL),
        if(grouping(slaes_channel) = 0, 'slaes_channel', NULL)
    ) AS grouped_by,
    year,
    category,
    country,
    slaes_channel,
    count(*) AS num_orders,
    count(DISTINCT fkid_customer) AS customers,
    ${finite_sales} AS total_sales
FROM (SELECT *, year(date_of_invoice)::INT AS year FROM processed_invoices)
GROUP BY CUBE (year, category, country, slaes_channel)
HAVING num_orders > 0
