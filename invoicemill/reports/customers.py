"""Customer reports: RFM scores, cohort retention, overdue customers and active customer counts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)

from invoicemill.functions import utc
from invoicemill.functions.amounts import round_for_ranking, finite_sum, sum_or_zero
from invoicemill.operators.running import group_sum, sum_before, with_running_aggregates
from invoicemill.schemas import CUSTOMER, TOTAL
from invoicemill.session import checkpoint


def _filter_dated_orders(invoices: DataFrame) -> DataFrame:
    return invoices.filter(isnotnull(CUSTOMER) & isnotnull("date_of_invoice"))


def _sort_key(whole: Column | int = 0, amount: Column | float = 0.0) -> Column:
    """Build a sortable struct that holds a count, timestamp or amount without losing precision."""
    return struct(lit(whole).cast("long").alias("whole"), lit(amount).alias("amount"))


def rfm_scores(invoices: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and revenue from 1 to `num_bins`.

    Scores are based on the fraction of customers with a strictly lower value. All three measures
    are ranked in one pass over their distinct values to find each score's lower bound (up to 15
    thresholds for five bins). Customers are then scored against those thresholds.
    """
    customers = checkpoint(
        _filter_dated_orders(invoices)
        .groupBy(CUSTOMER)
        .agg(
            F.max("date_of_invoice").alias("last_order"),
            count("*").alias("num_orders"),
            finite_sum(TOTAL).alias("total_revenue"),
        )
    )
    sort_keys = {
        "recency_score": _sort_key(whole=unix_micros("last_order")),
        "frequency_score": _sort_key(whole=col("num_orders")),
        "revenue_score": _sort_key(amount=round_for_ranking("total_revenue")),
    }
    value_counts = (
        customers.withColumns(sort_keys)
        .unpivot([], list(sort_keys), "measure", "standing")
        .groupBy("measure", "standing")
        .count()
    )
    ranked = with_running_aggregates(
        value_counts,
        [],
        ["measure", "standing"],
        before=sum_before("count"),
        all=group_sum("count"),
    )
    # Each measure counts every customer once, so the modulo removes the earlier measures' counts.
    score = expr(f"1 + ({num_bins} * (before % customers)) div customers")
    thresholds = (
        ranked.withColumn("customers", expr(f"`all` div {len(sort_keys)}"))
        .groupBy("measure", score.alias("score"))
        .agg(F.min("standing").alias("lowest"))
        .collect()
    )
    scores = dict.fromkeys(sort_keys, lit(1))
    for measure, bin_score, lower_bound in thresholds:
        candidate_score = when(sort_keys[measure] >= _sort_key(*lower_bound), bin_score)
        scores[measure] = greatest(scores[measure], candidate_score)
    return customers.withColumns(scores)


def compute_retention(invoices: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month.

    Both windows run over monthly aggregates, so their size does not depend on order volume.
    """
    first_month = F.min("month").over(Window.partitionBy(CUSTOMER))
    months_since = F.round(months_between("month", "cohort_month")).cast("int")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        _filter_dated_orders(invoices)
        .groupBy(CUSTOMER, utc.month_start("date_of_invoice").alias("month"))
        .agg(finite_sum(TOTAL).alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            (col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def find_overdue_customers(
    invoices: DataFrame,
    as_of: datetime,
    min_order_days: int = 5,
    gap_multiplier: float = 3.0,
) -> DataFrame:
    """Find regular customers inactive for more than `gap_multiplier` times their mean order gap.

    Regular customers have ordered on at least `min_order_days` distinct days. Gaps are measured
    between consecutive order days.
    """
    cutoff = utc.as_timestamp(as_of)
    day = col("day")
    return (
        _filter_dated_orders(invoices)
        .filter(col("date_of_invoice") <= cutoff)
        .groupBy(CUSTOMER, utc.day("date_of_invoice").alias("day"))
        .agg(count("*").alias("orders"), finite_sum(TOTAL).alias("revenue"))
        .groupBy(CUSTOMER)
        .agg(
            F.sum("orders").alias("num_orders"),
            count("*").alias("order_days"),
            F.sum("revenue").alias("total_revenue"),
            try_divide(datediff(F.max(day), F.min(day)), count("*") - 1).alias(
                "usual_days"
            ),
            datediff(utc.day(cutoff), F.max(day)).alias("silent_days"),
        )
        .filter(col("order_days") >= min_order_days)
        .filter(col("silent_days") > col("usual_days") * gap_multiplier)
    )


def count_active_customers(
    invoices: DataFrame, as_of: datetime, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact daily distinct customer counts over rolling windows of `spans` days.

    Each customer is counted once per day, by their latest order, so an order day covers the
    interval until their next one. Intervals are aggregated before being exploded into days.
    Every day from the first order through `as_of` has a row, with 0 if no customer was active.
    """
    max_span = max(spans)
    order_day = col("order_day")
    age = col("age")
    as_of_day = utc.day(utc.as_timestamp(as_of))
    next_order_day = lead(order_day).over(
        Window.partitionBy(CUSTOMER).orderBy(order_day)
    )
    interval_counts = checkpoint(
        _filter_dated_orders(invoices)
        .select(CUSTOMER, utc.day("date_of_invoice").alias("order_day"))
        .filter(order_day <= as_of_day)
        .distinct()
        .withColumn("days", least(datediff(next_order_day, order_day), lit(max_span)))
        .groupBy(order_day, "days")
        .count()
    )
    date_spine = interval_counts.agg(F.min(order_day).alias("first")).select(
        explode(sequence("first", as_of_day)), lit(1), lit(0)
    )
    return (
        interval_counts.union(date_spine)
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add(order_day, age).alias("report_day"))
        .agg(
            *(
                sum_or_zero(when(age < span, col("count"))).alias(f"active_{span}_days")
                for span in spans
            )
        )
        .filter(col("report_day") <= as_of_day)
    )
