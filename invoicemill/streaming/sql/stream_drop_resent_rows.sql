SELECT DISTINCT * EXCLUDE (received_at) FROM bronze_invoices
