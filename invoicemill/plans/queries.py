"""Entry points that run the batch jobs on a dataset and read back their output."""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from invoicemill.operators import gold, rules
from invoicemill.operators.validation import find_invalid_keys
from invoicemill.plans.aggregate import aggregate, stack_gold_tables
from invoicemill.plans.configured_rules import check_configured_rules
from invoicemill.plans.lineage import load_lines
from invoicemill.plans.policies import compare_policies
from invoicemill.plans.publish import compute_control_totals, publish
from invoicemill.plans.star_schema import build_star
from invoicemill.plans.suggested_rules import suggest_rules
from invoicemill.plans.validate import quarantine_violations, quarantine_rule, validate
from invoicemill.plans.verify import compare_published
from invoicemill.plans.whole_invoices import validate_whole_invoices
from invoicemill.schemas import INVALID_KEY, KEY
from invoicemill.session import new_work_path
from invoicemill.sources.datasets import (
    AS_OF,
    CSV_LINES,
    PREPROCESSED,
    PROCESSED,
    QUALITY_RULES,
    Dataset,
    read_table,
    table_path,
)
from invoicemill.sources.layers import write_layer
from invoicemill.sources.quarantine import Quarantine
from invoicemill.sources.warehouse import CatalogWarehouse


def create_sandbox_warehouse(spark: SparkSession) -> CatalogWarehouse:
    """Create a warehouse with isolated schemas so that shared tables cannot be overwritten."""
    prefix = f"trial_{uuid.uuid4().hex}_"
    return CatalogWarehouse(spark, prefix, new_work_path(spark, "warehouse"))


def _create_quarantine(spark: SparkSession) -> Quarantine:
    return Quarantine(spark, new_work_path(spark, "quarantine"))


def validate_invoices(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Validate the typed invoices and return the processed layer."""
    lake_root = new_work_path(spark, "lake")
    source = table_path(dataset, PREPROCESSED)
    return validate(
        spark, source, f"{lake_root}/processed", f"{lake_root}/quarantine", run_time
    )


def quarantine_sets(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Build all seven quarantine sets for one run, labelled by run date and rule."""
    quarantine = _create_quarantine(spark)
    invoices = read_table(spark, dataset, PREPROCESSED)
    quarantine_violations(
        invoices, rules.build_row_rules(run_time), quarantine, run_time
    )
    return quarantine.read_invoices()


def validate_rerun_same_day(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Return quarantine set sizes after two daily runs and a rerun of the second on clean data."""
    lake_root = new_work_path(spark, "lake")
    quarantine = Quarantine(spark, f"{lake_root}/quarantine")
    previous_day = run_time - timedelta(days=1)
    runs = (
        (PREPROCESSED, previous_day),
        (PREPROCESSED, run_time),
        (PROCESSED, run_time),
    )
    for table, run_ts in runs:
        validate(
            spark,
            table_path(dataset, table),
            f"{lake_root}/processed",
            quarantine.root,
            run_ts,
        )
    return quarantine.set_sizes([previous_day, run_time], rules.RULE_NAMES)


def _build_quarantine_set(
    spark: SparkSession, dataset: Dataset, run_time: datetime, rule_name: str
) -> DataFrame:
    invoices = read_table(spark, dataset, PREPROCESSED)
    return quarantine_rule(invoices, _create_quarantine(spark), run_time, rule_name)


def null_invoice_rows(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Quarantine and return rows with a null invoice number."""
    return _build_quarantine_set(spark, dataset, run_time, rules.MISSING_KEY)


def null_mandatory_rows(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Quarantine and return rows missing a mandatory field."""
    return _build_quarantine_set(spark, dataset, run_time, rules.MISSING_FIELD)


def duplicate_invoice_keys(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Quarantine and return duplicate invoice numbers."""
    return _build_quarantine_set(spark, dataset, run_time, rules.DUPLICATE_KEY)


def wrong_discount_rows(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Quarantine and return rows with a discount outside the range 0 to 1."""
    return _build_quarantine_set(spark, dataset, run_time, rules.INVALID_DISCOUNT)


def negative_value_rows(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Quarantine and return rows with a negative quantity, price, discount or shipping cost."""
    return _build_quarantine_set(spark, dataset, run_time, rules.NEGATIVE_VALUE)


def future_dated_rows(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Quarantine and return rows dated after the run time."""
    return _build_quarantine_set(spark, dataset, run_time, rules.FUTURE_DATE)


def inconsistent_return_rows(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Quarantine and return rows that are marked as returns but have a non-negative quantity."""
    return _build_quarantine_set(spark, dataset, run_time, rules.INCONSISTENT_RETURN)


def invalid_invoice_keys(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the invoice numbers that fail validation."""
    invoices = read_table(spark, dataset, PREPROCESSED)
    return find_invalid_keys(invoices, run_time).select(KEY).toDF(INVALID_KEY)


def configured_rule_checks(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Count the typed invoices that violate each user-configured rule."""
    lake_root = new_work_path(spark, "lake")
    return check_configured_rules(
        spark,
        layer=table_path(dataset, PREPROCESSED),
        rule_table=table_path(dataset, QUALITY_RULES),
        kept=f"{lake_root}/kept",
        quarantine=f"{lake_root}/quarantine",
        run_time=run_time,
    )


def compare_validation_policies(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Compare the rows retained per category when one quality rule is disabled or enforced."""
    source = table_path(dataset, PREPROCESSED)
    return compare_policies(spark, source, new_work_path(spark, "policies"), run_time)


def suggested_quality_rules(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Generate a draft rule table by profiling the validated invoices."""
    return suggest_rules(
        spark, table_path(dataset, PROCESSED), new_work_path(spark, "rules")
    )


def validate_multi_line_invoices(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the totals of invoices that pass invoice-level validation."""
    source = table_path(dataset, PREPROCESSED)
    return validate_whole_invoices(
        spark, source, new_work_path(spark, "quarantine"), run_time
    )


def trace_export_lines(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the status of every line in the export files after parsing and validation."""
    lake_root = new_work_path(spark, "lake")
    lines = read_table(spark, dataset, CSV_LINES)
    return load_lines(
        lines, f"{lake_root}/processed", f"{lake_root}/quarantine", run_time
    )


def _build_gold_table(
    spark: SparkSession, dataset: Dataset, table: gold.GoldTable
) -> DataFrame:
    invoices = read_table(spark, dataset, PROCESSED)
    return write_layer(table.build(invoices), new_work_path(spark, table.name))


def total_sales_by_category(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Build the gold table of sales and units per category."""
    return _build_gold_table(spark, dataset, gold.SALES_BY_CATEGORY)


def avg_order_by_customer(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Build the gold table of average order value, orders and revenue per customer."""
    return _build_gold_table(spark, dataset, gold.ORDERS_BY_CUSTOMER)


def sales_by_month(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Build the gold table of sales and average order value per month."""
    return _build_gold_table(spark, dataset, gold.SALES_BY_MONTH)


def sales_by_product(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Build the gold table of units and sales per product."""
    return _build_gold_table(spark, dataset, gold.SALES_BY_PRODUCT)


def returns_by_product(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Build the gold table of returns, orders and return rate per product."""
    return _build_gold_table(spark, dataset, gold.RETURNS_BY_PRODUCT)


def aggregate_gold_tables(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Build all five gold tables and union them under a common schema."""
    tables = aggregate(
        spark, table_path(dataset, PROCESSED), new_work_path(spark, "gold")
    )
    return stack_gold_tables(tables)


def _publish_to_sandbox(
    spark: SparkSession, dataset: Dataset
) -> tuple[str, str, CatalogWarehouse]:
    processed = table_path(dataset, PROCESSED)
    gold_root = new_work_path(spark, "gold")
    warehouse = create_sandbox_warehouse(spark)
    aggregate(spark, processed, gold_root)
    publish(spark, processed, gold_root, warehouse)
    return processed, gold_root, warehouse


def publish_warehouse_tables(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Publish the invoices and gold tables to a sandbox; return row counts and control totals."""
    _, _, warehouse = _publish_to_sandbox(spark, dataset)
    return compute_control_totals(warehouse)


def verify_published_tables(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Publish to a sandbox and report whether each table exactly matches its source."""
    return compare_published(spark, *_publish_to_sandbox(spark, dataset))


def sales_fact_table(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Build a star schema from the validated invoices and return the written fact table."""
    return build_star(
        spark, table_path(dataset, PROCESSED), new_work_path(spark, "star")
    )
