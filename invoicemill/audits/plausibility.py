"""Plausibility checks for anomalies in invoices that pass every validation rule."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    log10,
    log2,
    regexp_replace,
    sequence,
    shiftright,
    signum,
    size,
    sort_array,
    try_divide,
    when,
)

from invoicemill.functions import utc
from invoicemill.functions.amounts import (
    round_for_ranking,
    finite_or_null,
    is_finite,
    sum_or_zero,
)
from invoicemill.operators.rules import NON_NEGATIVE_COLUMNS
from invoicemill.operators.running import count_before, with_running_aggregates
from invoicemill.schemas import KEY, LABEL_COLUMNS

_WINDOWS_PER_RANGE = 100
# Upper bound on the relative rounding error of a float32 price: 0.70 is stored as 0.699999988.
_PRICE_ROUNDING = 6.1e-8
# Nigrini's (2012) thresholds for the mean absolute deviation of first digits from Benford's law.
CONFORMITY_LIMITS = {"close": 0.006, "acceptable": 0.012, "marginal": 0.015}


def find_misdated_invoices(
    invoices: DataFrame, max_days: int = 30, neighbours: int = 5
) -> DataFrame:
    """Find validated invoices dated far from the median date of neighbouring invoice numbers.

    Numbers are issued chronologically, so an outlier indicates a mistyped or backdated date. Each
    pattern of text around the digits is a separate series. Series with fewer than three invoices
    cannot be evaluated, and their invoices are returned with a null `expected_day`.
    """
    digits = regexp_replace(regexp_replace(KEY, "[^0-9]+", ""), "^0+", "")
    numbered = invoices.filter(isnotnull("date_of_invoice")).select(
        KEY,
        "date_of_invoice",
        regexp_replace(KEY, "[0-9]+", "0").alias("series"),
        digits.alias("digits"),
    )
    order = [length("digits"), "digits", KEY]
    # Split each series into ranges and replicate boundary rows into the adjacent range.
    first_range, own_range, last_range = (
        floor((col("place") + offset) / (_WINDOWS_PER_RANGE * neighbours))
        for offset in (-neighbours, 0, neighbours)
    )
    window = Window.partitionBy("series", "stretch").orderBy("place")
    days = collect_list(utc.day("date_of_invoice"))
    median = when(size("days") >= 3, get("days", shiftright(size("days") - 1, 1)))
    return (
        with_running_aggregates(numbered, ["series"], order, place=count_before())
        .withColumn("stretch", explode(sequence(first_range, last_range)))
        .withColumn(
            "days", sort_array(days.over(window.rowsBetween(-neighbours, neighbours)))
        )
        .filter(col("stretch") == own_range)
        .select(KEY, "date_of_invoice", median.alias("expected_day"))
        .withColumn("days_off", datediff(utc.day("date_of_invoice"), "expected_day"))
        .filter(isnull("days_off") | (F.abs("days_off") > max_days))
    )


def check_benford_conformity(invoices: DataFrame, min_orders: int = 300) -> DataFrame:
    """Measure how far the first digits of gross amounts deviate from Benford's law, per warehouse.

    Fabricated or capped amounts skew the distribution. `conformity` is null below `min_orders`.
    """
    gross = finite_or_null("unity_price") * col("quantity")
    exponent = log10(gross * (1 + _PRICE_ROUNDING))
    shares = [avg((col("digit") == digit).cast("int")) for digit in range(1, 10)]
    residuals = [
        share - math.log10(1 + 1 / digit) for digit, share in enumerate(shares, 1)
    ]
    deviation = col("deviation")
    grades = (
        when(deviation <= limit, grade) for grade, limit in CONFORMITY_LIMITS.items()
    )
    conformity = coalesce(*grades, lit("nonconforming"))
    overused_digit = array_position(array(*residuals), greatest(*residuals)).cast("int")
    return (
        invoices.filter(gross > 0)
        .withColumn("digit", floor(F.pow(10.0, exponent - floor(exponent))))
        .groupBy("warehouse_location")
        .agg(
            count("*").alias("num_orders"),
            (sum(map(F.abs, residuals)) / len(residuals)).alias("deviation"),
            overused_digit.alias("most_overused_digit"),
        )
        .withColumn("conformity", when(col("num_orders") >= min_orders, conformity))
    )


def compute_delivery_drift(
    delivery: DataFrame, published: DataFrame, max_drift: float = 0.1
) -> DataFrame:
    """Compute per-column distribution drift between a delivery and the published invoices.

    `drift` is the total variation distance: the fraction of the delivery's rows that would have to
    change for the distributions to match. Amounts are bucketed by sign and power of two, which
    exposes unit changes such as a feed switching to cents.
    """
    combined = delivery.withColumn("is_new", lit(True)).unionByName(
        published.withColumn("is_new", lit(False))
    )

    def share(is_new: bool, df: DataFrame) -> Column:
        row_count = sum_or_zero(when(col("is_new") == is_new, col("count")))
        return try_divide(row_count, lit(df.count()))

    new_share = col("new_share")
    old_share = col("old_share")
    is_null = isnull("value")
    label_counts = _count_column_values(
        combined, [*LABEL_COLUMNS, "order_priority"], "string"
    )
    amount_counts = _count_column_values(combined, NON_NEGATIVE_COLUMNS, "double")
    return (
        label_counts.union(
            amount_counts.withColumn("value", _magnitude_bucket("value"))
        )
        .groupBy("column_name", "value")
        .agg(
            share(True, delivery).alias("new_share"),
            share(False, published).alias("old_share"),
        )
        .groupBy("column_name")
        .agg(
            F.sum(new_share * is_null.cast("int")).alias("delivery_null_share"),
            F.sum(old_share * is_null.cast("int")).alias("published_null_share"),
            count_if(old_share == 0).alias("new_values"),
            (F.sum(F.abs(new_share - old_share)) / 2).alias("drift"),
        )
        .withColumn("is_suspect", round_for_ranking("drift") > max_drift)
    )


def _count_column_values(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    values = [col(name).cast(data_type).alias(name) for name in columns]
    unpivoted = df.unpivot("is_new", values, "column_name", "value")
    return unpivoted.groupBy("is_new", "column_name", "value").count()


def _magnitude_bucket(column: str) -> Column:
    exponent = floor(round_for_ranking(log2(F.abs(finite_or_null(column)))))
    bucket = concat_ws(" ", signum(column).cast("int"), exponent)
    return when(is_finite(column), bucket).when(isnotnull(column), "not finite")
