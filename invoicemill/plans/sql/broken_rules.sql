-- The list of the rules that a row breaks, in report order.
list_where(${rule_names}, [
    pkid_invoice IS NULL,
    count(pkid_invoice) OVER (PARTITION BY pkid_invoice) > 1,
    (percentage_discount < 0 OR percentage_discount > 1 OR isnan(percentage_discount)) IS TRUE,
    (least(quantity, unity_price, percentage_discount, shipping_cost) < 0) IS TRUE,
    (date_of_invoice > TIMESTAMPTZ '2026-01-01 00:00:00+00') IS TRUE,
    (is_returned AND quantity >= 0) IS TRUE,
    product_sku IS NULL OR quantity IS NULL OR date_of_invoice IS NULL OR unity_price IS NULL
        OR fkid_customer IS NULL OR percentage_discount IS NULL OR is_returned IS NULL
        OR shipment_provider IS NULL
])
