SELECT pkid_invoice AS pkid_invoice_unvalid
FROM preprocessed_invoices
GROUP BY ALL
HAVING count(*) > 1
