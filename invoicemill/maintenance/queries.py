"""Dataset entry points for the maintenance jobs. Jobs that modify a table operate on a copy."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from invoicemill.maintenance.backlog import catch_up
from invoicemill.maintenance.corrected_table import upsert_corrections
from invoicemill.maintenance.deliveries import append_delivery, backfill, store_by_month
from invoicemill.maintenance.gold_refresh import build_refreshable_gold, refresh_gold
from invoicemill.maintenance.rebalance import rebalance
from invoicemill.maintenance.replay import replay_rejected
from invoicemill.maintenance.restatements import compute_restated_sales
from invoicemill.maintenance.retention import forget_lapsed
from invoicemill.operators import corrections
from invoicemill.plans.aggregate import stack_gold_tables
from invoicemill.session import write_scratch_table, new_work_path
from invoicemill.sources.datasets import (
    AS_OF,
    BRONZE,
    CORRECTIONS,
    PREPROCESSED,
    PROCESSED,
    Dataset,
    read_table,
    table_path,
)
from invoicemill.sources.layers import write_layer


def rebalance_layer_files(
    spark: SparkSession, dataset: Dataset, num_files: int = 8
) -> DataFrame:
    """Rewrite the typed invoices as evenly sized files and return each row with its file number."""
    source = table_path(dataset, PREPROCESSED)
    return rebalance(spark, source, new_work_path(spark, "rebalanced"), num_files)


def append_new_invoices(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Append the typed invoices as a new delivery and return the updated processed layer."""
    lake = new_work_path(spark, "lake")
    write_layer(read_table(spark, dataset, PROCESSED), f"{lake}/processed")
    delivery = table_path(dataset, PREPROCESSED)
    return append_delivery(
        spark, delivery, f"{lake}/processed", f"{lake}/quarantine", run_time
    )


def catch_up_deliveries(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Load all hourly exports into an empty layer in delivery order and return the ledger."""
    lake = new_work_path(spark, "lake")
    return catch_up(
        spark,
        backlog=table_path(dataset, BRONZE),
        processed=f"{lake}/processed",
        quarantine=f"{lake}/quarantine",
        ledger=f"{lake}/ledger",
        run_time=run_time,
    )


def backfill_months(
    spark: SparkSession,
    dataset: Dataset,
    first_month: date = date(2024, 3, 1),
    last_month: date = date(2024, 5, 1),
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Backfill a range of months from the typed invoices and return the updated processed layer."""
    layer = new_work_path(spark, "monthly")
    store_by_month(spark, table_path(dataset, PROCESSED), layer)
    delivery = table_path(dataset, PREPROCESSED)
    return backfill(spark, delivery, layer, first_month, last_month, run_time)


def upsert_invoice_corrections(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Upsert valid corrections into the stored invoices and return the result."""
    lake = new_work_path(spark, "lake")
    return upsert_corrections(
        spark,
        processed=table_path(dataset, PROCESSED),
        log=table_path(dataset, CORRECTIONS),
        table=f"{lake}/corrected",
        quarantine=f"{lake}/quarantine",
        run_time=run_time,
    )


def invoice_version_history(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Write and return an audit trail of every version of each invoice."""
    history = corrections.build_version_history(
        read_table(spark, dataset, PROCESSED), read_table(spark, dataset, CORRECTIONS)
    )
    return write_layer(history, new_work_path(spark, "invoice_history"))


def publish_diff(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the invoices that pending corrections would insert, delete or update."""
    entries = corrections.get_valid_entries(
        read_table(spark, dataset, CORRECTIONS), run_time
    )
    latest = write_scratch_table(corrections.get_latest_entries(entries))
    return corrections.diff_invoices(read_table(spark, dataset, PROCESSED), latest)


def incremental_gold_refresh(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Build the five gold tables, refresh them from corrections and return them in one schema."""
    processed = table_path(dataset, PROCESSED)
    gold = new_work_path(spark, "gold")
    build_refreshable_gold(spark, processed, gold)
    log = table_path(dataset, CORRECTIONS)
    return stack_gold_tables(refresh_gold(spark, processed, log, gold, run_time))


def quarantine_replay(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Reprocess rejected invoices with their corrections and return the outcome for each."""
    lake = new_work_path(spark, "lake")
    return replay_rejected(
        spark,
        preprocessed=table_path(dataset, PREPROCESSED),
        log=table_path(dataset, CORRECTIONS),
        released=f"{lake}/released",
        quarantine=f"{lake}/quarantine",
        run_time=run_time,
    )


def sales_restated_by_day(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Return monthly orders and sales as first reported and after each day of corrections."""
    log = read_table(spark, dataset, CORRECTIONS)
    return compute_restated_sales(read_table(spark, dataset, PROCESSED), log, run_time)


def forget_lapsed_customers(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the processed layer with IDs erased for customers with no orders in two years."""
    source = table_path(dataset, PROCESSED)
    return forget_lapsed(spark, source, new_work_path(spark, "processed"), run_time)
