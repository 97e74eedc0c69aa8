"""Sketches and samples that approximate full tables with known error bounds."""
