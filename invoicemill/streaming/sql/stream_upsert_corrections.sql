${upsert_invoice_corrections}
