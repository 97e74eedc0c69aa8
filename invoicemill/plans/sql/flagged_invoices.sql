-- The typed invoices, each with the rules it breaks.
SELECT *, ${broken_rules} AS broken FROM preprocessed_invoices
