"""Spark pipelines that turn raw sales invoices into validated, aggregated and published tables."""

__version__ = "0.1.0"
