"""Detect volume anomalies and distribution drift that suggest a broken feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count_if,
    date_add,
    explode,
    isnotnull,
    least,
    lit,
    month,
    posexplode,
    sequence,
    try_divide,
    when,
    year,
)

from invoicemill.functions import utc
from invoicemill.functions.amounts import finite_sum, sum_or_zero
from invoicemill.schemas import TOTAL
from invoicemill.session import checkpoint

DRIFT_COLUMNS = (
    "category",
    "country",
    "payment_method",
    "slaes_channel",
    "shipment_provider",
)


def detect_volume_anomalies(invoices: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Classify daily order counts as `surge`, `drop` or `normal` against the trailing average."""
    day = col("invoice_day")
    lag = col("lag")
    orders = col("num_orders")
    daily_totals = checkpoint(
        invoices.filter(isnotnull("date_of_invoice"))
        .groupBy(utc.day("date_of_invoice").alias("invoice_day"))
        .agg(F.count("*").alias("num_orders"), finite_sum(TOTAL).alias("day_sales"))
    )
    calendar = daily_totals.agg(sequence(F.min(day), F.max(day)).alias("days")).select(
        posexplode("days").alias("days_before", "invoice_day")
    )
    # Compute the rolling sum by replicating each day's count to the days whose baseline uses it.
    volumes = (
        daily_totals.withColumn("lag", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add(day, lag).alias("invoice_day"))
        .agg(
            F.sum(when(lag == 0, orders)).alias("num_orders"),
            F.sum(when(lag == 0, col("day_sales"))).alias("day_sales"),
            F.sum(when(lag > 0, orders)).alias("orders_before"),
        )
    )
    baseline = when(
        col("days_before") >= baseline_days, col("orders_before") / baseline_days
    )
    status = (
        when(orders > baseline * 2, "surge")
        .when(orders < baseline / 2, "drop")
        .when(baseline.isNotNull(), "normal")
    )
    return (
        calendar.join(volumes, "invoice_day", "left")
        .fillna(0)
        .select(
            day,
            orders,
            "day_sales",
            baseline.alias("baseline"),
            status.alias("verdict"),
        )
    )


def compute_distribution_drift(
    invoices: DataFrame, columns: tuple[str, ...] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute month-over-month total variation distance per column (0 identical, 1 disjoint)."""
    value_counts = checkpoint(
        invoices.filter(isnotnull("date_of_invoice"))
        .withColumn("period", utc.month_start("date_of_invoice"))
        .unpivot("period", list(columns), "column_name", "value")
        .groupBy("period", "column_name", "value")
        .count()
    )
    # Each row is counted once per column, so any single column gives the monthly row totals.
    first_column_counts = value_counts.filter(col("column_name") == columns[0])
    totals = _with_previous_month(first_column_counts).toDF(
        "period", "month_now", "month_before"
    )
    current = col("rows_now")
    previous = col("rows_before")
    share_delta = try_divide(current, "month_now") - try_divide(
        previous, "month_before"
    )
    return (
        _with_previous_month(value_counts, "column_name", "value")
        # Safe to broadcast: one row per calendar month, regardless of invoice volume.
        .join(broadcast(totals.filter("month_now > 0 AND month_before > 0")), "period")
        .groupBy(
            "column_name", year("period").alias("year"), month("period").alias("month")
        )
        .agg(
            least(F.sum(F.abs(share_delta)) / 2, lit(1.0)).alias("drift"),
            count_if(previous == 0).alias("new_values"),
            count_if(current == 0).alias("lost_values"),
        )
    )


def _with_previous_month(counts: DataFrame, *keys: str) -> DataFrame:
    """Return per-key counts for each month (`rows_now`) and the previous month (`rows_before`)."""
    lag, count = col("lag"), col("count")
    return (
        counts.withColumn("lag", explode(lit([0, 1])))
        .groupBy(add_months("period", lag).alias("period"), *keys)
        .agg(
            sum_or_zero(when(lag == 0, count)).alias("rows_now"),
            sum_or_zero(when(lag == 1, count)).alias("rows_before"),
        )
    )
