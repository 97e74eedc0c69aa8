"""Load a new delivery of typed invoices into an existing processed layer."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from invoicemill.functions import utc
from invoicemill.operators.gold import MONTH_KEYS
from invoicemill.operators.rules import build_row_rules
from invoicemill.operators.validation import find_duplicate_keys, filter_valid_invoices
from invoicemill.plans.validate import validate_and_quarantine
from invoicemill.schemas import INT, INVOICE_SCHEMA, KEY, concat_schemas, build_schema
from invoicemill.session import run_concurrently, scratch_scope, write_scratch_table
from invoicemill.sources import files, keyed
from invoicemill.sources.layers import append_layer, read_layer, replace_partitions
from invoicemill.sources.quarantine import Quarantine

ALREADY_STORED = "already_stored"
MONTHLY_SCHEMA = concat_schemas(INVOICE_SCHEMA, build_schema(year=INT, month=INT))


def _is_partitioned_by_month(spark: SparkSession, layer: str) -> bool:
    return any(name.startswith("year=") for name in files.list_names(spark, layer))


def _rebalance_by_month(invoices: DataFrame) -> DataFrame:
    """Rebalance by year and month to avoid small files; Spark splits oversized partitions."""
    with_month = invoices.withColumns(utc.year_and_month("date_of_invoice"))
    return with_month.hint("rebalance", *MONTH_KEYS)


def add_invoices(invoices: DataFrame, layer: str) -> None:
    """Append invoices to a layer, preserving any monthly partitioning or bucketing."""
    if _is_partitioned_by_month(invoices.sparkSession, layer):
        append_layer(_rebalance_by_month(invoices), layer, MONTH_KEYS)
    elif num_buckets := keyed.get_bucket_count(invoices.sparkSession, layer):
        keyed.append(invoices, layer, num_buckets)
    else:
        append_layer(invoices, layer)


def append_delivery(
    spark: SparkSession,
    delivery: str,
    processed: str,
    quarantine: str,
    run_time: datetime,
) -> DataFrame:
    """Validate a delivery and append its new invoices to the processed layer.

    Invalid rows are quarantined by rule, and valid rows with an existing invoice number go to
    `already_stored`, alongside those from the day's other deliveries. Returns the updated layer.
    """
    stored = read_layer(spark, processed, finished=False)
    incoming = read_layer(spark, delivery)
    delivery_quarantine = Quarantine(spark, quarantine).of_delivery(incoming)
    # Scan only the large layer's keys, once; both writes reuse the small set of conflicts.
    existing_keys = stored.select(KEY).join(
        incoming.select(KEY).distinct(), KEY, "left_semi"
    )
    with scratch_scope(spark):
        valid, conflicts = run_concurrently(
            spark,
            [
                lambda: validate_and_quarantine(
                    incoming, delivery_quarantine, run_time
                ),
                lambda: write_scratch_table(existing_keys),
            ],
        )
        duplicates, new_invoices = (
            valid.join(conflicts, KEY, how) for how in ("left_semi", "left_anti")
        )
        run_concurrently(
            spark,
            [
                lambda: delivery_quarantine.replace_set(
                    duplicates, run_time, ALREADY_STORED
                ),
                lambda: add_invoices(new_invoices, processed),
            ],
        )
    return read_layer(spark, processed, finished=False)


def store_by_key(spark: SparkSession, processed: str, keyed_layer: str) -> None:
    """Copy a layer, bucketed by invoice number so that later updates avoid shuffling it."""
    files.require_no_overlap(spark, processed, keyed_layer)
    keyed.lay_out(read_layer(spark, processed), keyed_layer)


def store_by_month(spark: SparkSession, processed: str, monthly_layer: str) -> None:
    """Copy a layer, partitioned by UTC year and month. Null dates get their own partition."""
    files.require_no_overlap(spark, processed, monthly_layer)
    writer = _rebalance_by_month(read_layer(spark, processed)).write.partitionBy(
        *MONTH_KEYS
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        monthly_layer, mode="overwrite"
    )


def _year_and_month(months_since_year_zero: int) -> tuple[int, int]:
    return months_since_year_zero // 12, months_since_year_zero % 12 + 1


def backfill(
    spark: SparkSession,
    delivery: str,
    monthly_layer: str,
    first_month: date,
    last_month: date,
    run_time: datetime,
) -> DataFrame:
    """Overwrite a range of monthly partitions in a `store_by_month` layer from a delivery.

    Loads the delivery's valid rows for those months, unless their invoice number exists outside
    the range. Other partitions are left untouched. Returns the updated layer.
    """
    first, last = (day.year * 12 + day.month - 1 for day in (first_month, last_month))
    if first > last:
        raise ValueError(f"the range from {first_month} to {last_month} holds no month")
    entries = files.list_names(spark, monthly_layer)
    if not all(name.startswith(("year=", "_", ".")) for name in entries):
        raise ValueError(f"{monthly_layer} is not stored by month")
    in_range = (col("year") * 12 + col("month") - 1).between(first, last)

    rows = read_layer(spark, delivery)
    start, end = (
        utc.as_timestamp(datetime(*_year_and_month(n), 1)) for n in (first, last + 1)
    )
    date_in_range = (col("date_of_invoice") >= start) & (col("date_of_invoice") < end)
    valid = filter_valid_invoices(
        rows.filter(date_in_range), build_row_rules(run_time), find_duplicate_keys(rows)
    )
    reader = spark.read.schema(MONTHLY_SCHEMA)
    retained = reader.parquet(monthly_layer).filter(~in_range | isnull("year"))
    incoming = _rebalance_by_month(valid.join(retained, KEY, "left_anti"))
    months = map(_year_and_month, range(first, last + 1))
    replace_partitions(incoming, monthly_layer, MONTH_KEYS, months)
    return reader.parquet(monthly_layer).drop(*MONTH_KEYS)
