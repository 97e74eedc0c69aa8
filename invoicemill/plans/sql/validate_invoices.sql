SELECT * FROM preprocessed_invoices QUALIFY ${is_valid}
