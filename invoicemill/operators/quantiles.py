"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, try_divide, when

from invoicemill.operators.running import group_sum, sum_before, with_running_aggregates
from invoicemill.session import checkpoint


def describe(
    df: DataFrame, keys: Sequence[str], value: Column, **probabilities: float
) -> DataFrame:
    """Compute per-group `row_count`, plus `value_count`, `mean` and quantiles of non-null values.

    The quantile for probability p is at position p * (n - 1) of the n sorted values, interpolated
    linearly. Spark's `percentile` holds all of a group's values in one task. This builds a
    histogram instead and derives each value's positions from the cumulative counts.
    """
    histogram_df = checkpoint(
        df.withColumn("value", value)
        .groupBy(*keys, "value")
        .agg(count("*").alias("rows"), count("value").alias("copies"))
    )
    cumulative_df = with_running_aggregates(
        histogram_df,
        keys,
        ["value"],
        below=sum_before("copies"),
        size=group_sum("copies"),
    )

    def get_value_at(position: Column) -> Column:
        covers_position = (position - col("below")).between(0, col("copies") - 1)
        return F.max(when(covers_position, col("value")))

    def compute_quantile(probability: float) -> Column:
        position = (col("size") - 1) * probability
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return low + (high - low) * F.max(position - floor(position))

    return cumulative_df.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum("copies").alias("value_count"),
        try_divide(F.sum(col("value") * col("copies")), F.sum("copies")).alias("mean"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )
