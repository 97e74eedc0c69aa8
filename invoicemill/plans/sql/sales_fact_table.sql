SELECT
    pkid_invoice, quantity, date_of_invoice, unity_price, percentage_discount, shipping_cost,
    is_returned, total_cost_invoice,
    dense_rank() OVER (
        ORDER BY payment_method NULLS FIRST, slaes_channel NULLS FIRST, order_priority NULLS FIRST
    ) AS terms_key,
    dense_rank() OVER (
        ORDER BY shipment_provider NULLS FIRST, warehouse_location NULLS FIRST, country NULLS FIRST
    ) AS route_key,
    dense_rank() OVER (
        ORDER BY product_sku NULLS FIRST, product_description NULLS FIRST, category NULLS FIRST
    ) AS product_key,
    dense_rank() OVER (ORDER BY fkid_customer NULLS FIRST) AS customer_key
FROM processed_invoices
