"""Ledgers: incremental counts and sums per group that support adding and retracting invoices.

Subtracting from a single sum cannot undo a NaN or recover the precision lost to a huge incorrect
total. Each group therefore has one ledger line per magnitude band, plus separate lines for NaN,
each infinity and null. A line is dropped entirely once its last invoice is retracted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    log1p,
    rint,
    try_divide,
    when,
)

from invoicemill.functions.amounts import finite_or_null, is_finite, sum_or_zero
from invoicemill.operators.gold import GOLD_INPUTS, with_group_keys
from invoicemill.schemas import TOTAL

# Totals in the same band are within a factor of e**4 (about 55) of each other.
BAND_WIDTH = 4
_SUM_COLUMNS = ("orders", "sales", "orders_with_units", "units", "returns")


def to_signed_deltas(invoices_df: DataFrame, weight: int) -> DataFrame:
    """Select the ledger's input columns with a `weight` of 1 to add invoices or -1 to retract."""
    return invoices_df.select(*GOLD_INPUTS, lit(weight).cast("long").alias("weight"))


def build_ledger_lines(deltas_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate signed deltas by `keys` and `band`. A non-finite total is its own `band`."""
    weight = col("weight")
    band = coalesce(rint(log1p(F.abs(finite_or_null(TOTAL))) / BAND_WIDTH), TOTAL)
    return (
        with_group_keys(deltas_df)
        .groupBy(*keys, band.alias("band"))
        .agg(
            F.sum(weight).alias("orders"),
            F.sum(weight * finite_or_null(TOTAL)).alias("sales"),
            F.sum(when(isnotnull("quantity"), weight)).alias("orders_with_units"),
            F.sum(weight * col("quantity")).alias("units"),
            F.sum(when(col("is_returned"), weight)).alias("returns"),
        )
    )


def merge_ledger_lines(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the lines of several ledgers and drop those with no remaining invoices."""
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return (
        lines_df.repartition(*keys)
        .groupBy(*keys, "band")
        .agg(*sums)
        .filter(col("orders") > 0)
    )


def compute_measures(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ledger lines (at most a few hundred per group) to match `aggregate_measures`."""
    sales = F.sum(when(is_finite("band"), col("sales")).otherwise(col("band")))
    orders_with_total = F.sum(when(isnotnull("band"), col("orders")))
    return (
        merge_ledger_lines(lines_df, keys)
        .groupBy(*keys)
        .agg(
            sales.alias("sales_total"),
            try_divide(sales, orders_with_total).alias("sales_mean"),
            when(F.sum("orders_with_units") > 0, F.sum("units")).alias("units"),
            F.sum("orders").alias("num_orders"),
            sum_or_zero("returns").alias("returns"),
        )
        .withColumn("return_rate", try_divide("returns", "num_orders"))
    )
