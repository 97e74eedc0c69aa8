"""Query entry points that run each audit on a dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from invoicemill.audits import (
    billing,
    hotspots,
    labels,
    plausibility,
    prices,
    raw_export,
    rejections,
    trends,
)
from invoicemill.operators import csv_lines
from invoicemill.plans.preprocess import quarantine_malformed
from invoicemill.session import new_work_path
from invoicemill.sources.datasets import (
    AS_OF,
    BRONZE,
    CSV_LINES,
    PREPROCESSED,
    PROCESSED,
    Dataset,
    read_table,
)


def csv_schema_check(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Compare each export file's header with the expected columns."""
    headers = csv_lines.parse_headers(read_table(spark, dataset, CSV_LINES))
    return headers.select(*csv_lines.HEADER_REPORT_COLUMNS)


def csv_malformed_lines(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Quarantine and return CSV lines that a permissive read would pad, truncate or misparse."""
    lines = read_table(spark, dataset, CSV_LINES)
    return quarantine_malformed(lines, new_work_path(spark, "quarantine"), run_time)


def bronze_column_profile(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Profile every raw column."""
    return raw_export.profile_columns(read_table(spark, dataset, BRONZE))


def conversion_loss_report(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Report raw values that fail to cast."""
    return raw_export.find_cast_failures(read_table(spark, dataset, BRONZE))


def mendable_raw_values(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Report raw values that fail to cast, with their suggested repairs."""
    return raw_export.suggest_value_repairs(read_table(spark, dataset, BRONZE))


def invoice_number_gaps(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Find ranges of missing invoice numbers."""
    return raw_export.find_number_gaps(read_table(spark, dataset, BRONZE))


def late_arrival_report(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Summarize late-arriving raw rows by arrival date."""
    return raw_export.summarize_late_arrivals(
        read_table(spark, dataset, BRONZE), run_time
    )


def rejected_rows_with_reasons(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Return every row rejected by validation, with the rules it violates."""
    return rejections.get_rejected_rows(
        read_table(spark, dataset, PREPROCESSED), run_time
    )


def layer_reconciliation(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Reconcile the row counts and amounts kept by validation and rejected by each rule."""
    return rejections.reconcile_by_outcome(
        read_table(spark, dataset, PREPROCESSED), run_time
    )


def rule_scorecard_by_month(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Report each rule's violation rate by month and warehouse."""
    return rejections.build_rule_scorecard(
        read_table(spark, dataset, PREPROCESSED), run_time
    )


def fault_hotspots(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Find each rule's violation hotspots by day, warehouse, channel and payment method."""
    return hotspots.find_violation_hotspots(
        read_table(spark, dataset, PREPROCESSED), run_time
    )


def return_rate_lost_in_validation(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Compare each product's return rate before and after validation."""
    invoices = read_table(spark, dataset, PREPROCESSED)
    return rejections.compare_return_rates(invoices, run_time)


def duplicate_key_diagnosis(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Classify the cause of each duplicate invoice number."""
    return rejections.diagnose_duplicate_keys(read_table(spark, dataset, PREPROCESSED))


def suspected_double_billing(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Find sales billed again within ten minutes under a new invoice number."""
    return billing.find_duplicate_billings(read_table(spark, dataset, PROCESSED))


def match_returns_to_sales(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Match each credit note to the sale it most likely refunds."""
    return billing.match_credit_notes(read_table(spark, dataset, PREPROCESSED))


def price_outliers_by_product(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Find validated invoices whose unit price is an outlier for their product."""
    invoices = read_table(spark, dataset, PROCESSED)
    return prices.find_price_outliers(
        invoices, prices.compute_price_quartiles(invoices)
    )


def clipped_price_baseline(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Compute each product's normal price range after removing outliers."""
    return prices.compute_sigma_clipped_ranges(read_table(spark, dataset, PROCESSED))


def daily_volume_anomalies(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Compare daily order counts with the trailing four-week average."""
    return trends.detect_volume_anomalies(read_table(spark, dataset, PROCESSED))


def monthly_mix_drift(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Measure monthly distribution drift in category, country, payment, channel and carrier."""
    return trends.compute_distribution_drift(read_table(spark, dataset, PROCESSED))


def standardize_labels(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Map each label variant to its canonical spelling."""
    return labels.build_spelling_map(read_table(spark, dataset, PROCESSED))


def misdated_invoices(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Find validated invoices dated more than 30 days from those with neighbouring numbers."""
    return plausibility.find_misdated_invoices(read_table(spark, dataset, PROCESSED))


def leading_digit_audit(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Check the first digits of each warehouse's amounts against Benford's law."""
    return plausibility.check_benford_conformity(read_table(spark, dataset, PROCESSED))


def delivery_drift_check(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Measure per-column drift between preprocessed invoices (the delivery) and validated ones."""
    delivery = read_table(spark, dataset, PREPROCESSED)
    return plausibility.compute_delivery_drift(
        delivery, read_table(spark, dataset, PROCESSED)
    )
