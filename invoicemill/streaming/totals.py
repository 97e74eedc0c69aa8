"""Streaming aggregations that maintain summary tables and update past periods with late data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, window
from pyspark.sql.streaming import StreamingQuery

from invoicemill.operators.gold import SALES_BY_MONTH
from invoicemill.operators.preprocess import parse_column
from invoicemill.operators.rules import is_invalid_discount
from invoicemill.streaming.runtime import overwrite_each_batch

ALERT_MIN_ROWS = 10
ALERT_ERROR_RATE = 0.25


def start_monthly_sales(
    invoices: DataFrame, table: str, state: str, every: str | None = None
) -> StreamingQuery:
    """Update the monthly sales gold table as validated invoices arrive."""
    return overwrite_each_batch(SALES_BY_MONTH.build(invoices), table, state, every)


def aggregate_quality_windows(bronze: DataFrame) -> DataFrame:
    """Count errors by type in 24-hour windows sliding every 6 hours, and flag high error rates."""
    error_flags = {
        "missing_keys": parse_column("invoiceno").isNull(),
        "missing_customers": parse_column("customerid").isNull(),
        "wrong_discounts": is_invalid_discount(parse_column("discount")),
    }
    row_count = col("row_count")
    is_alert = (row_count >= ALERT_MIN_ROWS) & (
        greatest(*error_flags) >= row_count * ALERT_ERROR_RATE
    )
    return (
        bronze.withColumns(error_flags)
        .groupBy(window("received_at", "24 hours", "6 hours"))
        .agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in error_flags)
        )
        .select(col("window.start").alias("span_start"), row_count, *error_flags)
        .withColumn("is_alert", is_alert)
    )


def start_quality_alerts(
    bronze: DataFrame, table: str, state: str, every: str | None = None
) -> StreamingQuery:
    """Update a table with the output of `aggregate_quality_windows` as raw rows arrive."""
    return overwrite_each_batch(aggregate_quality_windows(bronze), table, state, every)
