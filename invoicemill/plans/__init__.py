"""Batch jobs that move invoices from CSV exports to the warehouse. Each job operates on paths."""
