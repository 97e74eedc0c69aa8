"""Readers and writers for exports, Parquet layers, the quarantine and the warehouse."""
