"""Sales reports on validated invoices. Sums ignore totals that are null, NaN or infinite."""
