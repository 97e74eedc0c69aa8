"""Idempotent maintenance jobs that update existing tables."""
