"""Data quality reports covering issues in the data and the impact of validation."""
