"""Queries that run each stream over all available files of a dataset and return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from invoicemill.maintenance.corrected_table import CorrectedTable
from invoicemill.operators.gold import SALES_BY_MONTH
from invoicemill.schemas import (
    ARRIVAL_SCHEMA,
    INVOICE_SCHEMA,
    RAW_SCHEMA,
    concat_schemas,
)
from invoicemill.session import new_work_path
from invoicemill.sources.datasets import (
    AS_OF,
    BRONZE,
    CORRECTIONS,
    PREPROCESSED,
    PROCESSED,
    TABLE_SCHEMAS,
    Dataset,
    table_path,
)
from invoicemill.sources.quarantine import Quarantine
from invoicemill.streaming import intake, totals
from invoicemill.streaming.corrections import start_correcting
from invoicemill.streaming.live_lake import LiveLake, start_live_lake
from invoicemill.streaming.prices import start_price_alerts
from invoicemill.streaming.runtime import read_parquet_stream


def _prepare_stream(
    spark: SparkSession, dataset: Dataset, table: str
) -> tuple[DataFrame, str, str]:
    """Return a streaming DataFrame for the table, plus new output and checkpoint paths."""
    stream = read_parquet_stream(
        spark, table_path(dataset, table), TABLE_SCHEMAS[table]
    )
    work_dir = new_work_path(spark, "stream")
    return stream, f"{work_dir}/output", f"{work_dir}/state"


def stream_preprocess_invoices(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Parse a stream of raw rows and return the preprocessed layer."""
    bronze, output_path, checkpoint = _prepare_stream(spark, dataset, BRONZE)
    intake.start_preprocessing(
        bronze, output_path, checkpoint, run_time
    ).awaitTermination()
    return spark.read.schema(concat_schemas(INVOICE_SCHEMA, ARRIVAL_SCHEMA)).parquet(
        output_path
    )


def stream_quarantine_rows(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Stream parsed invoices through the six row-level rules and return the quarantined rows."""
    invoices, output_path, checkpoint = _prepare_stream(spark, dataset, PREPROCESSED)
    intake.start_quarantining(
        invoices, output_path, checkpoint, run_time
    ).awaitTermination()
    return Quarantine(spark, output_path).read_columns(INVOICE_SCHEMA).drop("data_date")


def stream_drop_resent_rows(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Deduplicate a stream of raw rows and return the result."""
    bronze, output_path, checkpoint = _prepare_stream(spark, dataset, BRONZE)
    intake.start_dropping_resent_rows(
        bronze, output_path, checkpoint
    ).awaitTermination()
    return spark.read.schema(RAW_SCHEMA).parquet(output_path)


def stream_sales_by_month(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Aggregate a stream of validated invoices and return the monthly sales gold table."""
    invoices, output_path, checkpoint = _prepare_stream(spark, dataset, PROCESSED)
    totals.start_monthly_sales(invoices, output_path, checkpoint).awaitTermination()
    return spark.read.schema(SALES_BY_MONTH.schema).parquet(output_path)


def stream_quality_alerts(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return error counts and alerts for 24-hour sliding windows over the raw stream."""
    bronze, output_path, checkpoint = _prepare_stream(spark, dataset, BRONZE)
    totals.start_quality_alerts(bronze, output_path, checkpoint).awaitTermination()
    return spark.read.parquet(output_path)


def stream_bronze_to_gold(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Return sales by category for the raw rows that are still valid once the stream finishes."""
    bronze, output_path, checkpoint = _prepare_stream(spark, dataset, BRONZE)
    lake = LiveLake.under(output_path)
    start_live_lake(bronze, lake, checkpoint, run_time).awaitTermination()
    return spark.read.parquet(lake.category_sales)


def stream_upsert_corrections(
    spark: SparkSession, dataset: Dataset, run_time: datetime = AS_OF
) -> DataFrame:
    """Apply the correction log to the published invoices as a stream and return the result."""
    log, output_path, checkpoint = _prepare_stream(spark, dataset, CORRECTIONS)
    processed = table_path(dataset, PROCESSED)
    table = f"{output_path}/corrected"
    query = start_correcting(
        log, processed, table, f"{output_path}/quarantine", checkpoint, run_time
    )
    query.awaitTermination()
    return CorrectedTable(spark, processed, table).read()


def stream_price_alerts(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return price outliers in the parsed invoice stream, relative to the validated invoices."""
    invoices, output_path, checkpoint = _prepare_stream(spark, dataset, PREPROCESSED)
    start_price_alerts(
        invoices, table_path(dataset, PROCESSED), output_path, checkpoint
    ).awaitTermination()
    return spark.read.parquet(output_path).drop("batch")
