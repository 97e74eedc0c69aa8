"""Models for risk scoring, imputation, segmentation, forecasting and market basket analysis.

Iterative models first aggregate the invoices into weighted cells in a single pass, so the cost
of each iteration is independent of the number of invoices.
"""
