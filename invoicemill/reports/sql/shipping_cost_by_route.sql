SELECT
    shipment_provider,
    warehouse_location,
    country,
    order_priority,
    count(*) AS shipments,
    count(charge) AS costed_shipments,
    avg(charge) AS mean_cost,
    quantile_cont(charge, 0.5) AS median_cost,
    quantile_cont(charge, 0.95) AS p95_cost
FROM (
    SELECT *, if(isfinite(shipping_cost), shipping_cost::DOUBLE, NULL) AS charge
    FROM processed_invoices
)
GROUP BY ALL
