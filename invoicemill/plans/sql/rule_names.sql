-- The seven rules in report order.
[
    'null_invoice', 'duplicates_invoice', 'wrong_discount', 'negative_values', 'unvalid_dates',
    'logical_constistency', 'null_rows'
]
