SELECT
    note.pkid_invoice, note.fkid_customer, note.product_sku, note.date_of_invoice, note.quantity,
    sale_invoice, sold_at
FROM (FROM preprocessed_invoices WHERE is_returned AND quantity < 0) AS note
LEFT JOIN LATERAL (
    SELECT sale.pkid_invoice AS sale_invoice, sale.date_of_invoice AS sold_at
    FROM preprocessed_invoices AS sale
    WHERE NOT sale.is_returned AND sale.quantity > 0 AND sale.pkid_invoice IS NOT NULL
        AND sale.fkid_customer = note.fkid_customer AND sale.product_sku = note.product_sku
        AND sale.date_of_invoice <= note.date_of_invoice
    ORDER BY sold_at DESC, sale_invoice DESC
    LIMIT 1
) ON true
