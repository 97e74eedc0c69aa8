"""Approximate order value quantiles using a mergeable, bounded-size sketch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, get, lit, percentile_approx, posexplode

from invoicemill.functions.amounts import is_finite
from invoicemill.schemas import TOTAL


def order_value_quantiles(
    invoices: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of finite order totals per category, within a relative `rank_error`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        invoices.filter(is_finite(TOTAL))
        .groupBy("category")
        .agg(
            count("*").alias("num_orders"),
            percentile_approx(TOTAL, probabilities, int(1 / rank_error)).alias(
                "values"
            ),
        )
        .select("*", posexplode("values").alias("index", "order_value"))
        .withColumn("percent_point", get(lit(list(percentiles)), "index"))
        .select("category", "percent_point", "num_orders", "order_value")
    )
