-- Whether a row holds an impossible value.
coalesce(
    percentage_discount > 1 OR isnan(percentage_discount)
    OR quantity < 0 OR unity_price < 0 OR percentage_discount < 0 OR shipping_cost < 0
    OR date_of_invoice > TIMESTAMPTZ '2026-01-01 00:00:00+00'
    OR (is_returned AND quantity >= 0),
    false
)
