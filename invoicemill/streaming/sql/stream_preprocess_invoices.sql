${typed_invoices}
