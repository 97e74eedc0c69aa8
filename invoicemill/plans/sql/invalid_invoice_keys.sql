${duplicate_invoice_keys}
UNION
SELECT pkid_invoice FROM preprocessed_invoices WHERE ${is_faulty}
