"""Per-product outlier detection for unit prices."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, sqrt, when

from invoicemill.functions.amounts import is_finite
from invoicemill.operators.frames import union_all
from invoicemill.operators.quantiles import describe
from invoicemill.operators.skew import HotKeys
from invoicemill.schemas import KEY, PRODUCT
from invoicemill.session import checkpoint, write_scratch_table


def _get_priced_invoices(invoices: DataFrame) -> DataFrame:
    priced = invoices.filter(isnotnull(PRODUCT) & is_finite("unity_price"))
    return priced.withColumn("price", col("unity_price").cast("double"))


def compute_price_quartiles(invoices: DataFrame, min_prices: int = 8) -> DataFrame:
    """Materialize exact `q1` and `q3` for each product with at least `min_prices` finite prices."""
    stats = describe(
        _get_priced_invoices(invoices), [PRODUCT], col("price"), q1=0.25, q3=0.75
    )
    eligible = stats.filter(col("value_count") >= min_prices)
    return write_scratch_table(eligible.select(PRODUCT, "q1", "q3"))


def find_price_outliers(
    invoices: DataFrame, quartiles: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find invoices priced more than `iqr_multiplier` IQRs outside their product's quartiles."""
    priced = _get_priced_invoices(invoices)
    price = col("price")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier
    side = when(price < q1 - margin, "low").when(price > q3 + margin, "high")
    return (
        HotKeys.find(priced, [PRODUCT])
        .join(priced, quartiles)
        .select(KEY, PRODUCT, "unity_price", q1, q3, side.alias("side"))
        .filter(isnotnull("side"))
    )


def compute_sigma_clipped_ranges(
    invoices: DataFrame, num_sigmas: float = 3.0, tolerance: float = 0.001
) -> DataFrame:
    """Compute each product's normal price range by iterative sigma clipping.

    Each iteration removes prices more than `num_sigmas` standard deviations plus `tolerance` from
    the mean, until none are removed. Iterations run on a histogram of distinct prices and only
    process products that have not yet converged.
    """
    price, frequency = col("price"), col("count")

    def weighted_mean(value: Column) -> Column:
        return F.sum(frequency * value) / F.sum(frequency)

    def within_bounds(name: str) -> Column:
        return F.abs(col(name) - col("mean_price")) <= col("reach")

    # Centre on the previous mean to keep the variance numerically stable for large, similar prices.
    offset = price - col("mean_price")
    variance = greatest(weighted_mean(offset**2) - weighted_mean(offset) ** 2, lit(0.0))
    mean_price = weighted_mean(price).alias("mean_price")
    aggregates = [
        F.sum(frequency).alias("kept_rows"),
        mean_price,
        F.min(price).alias("low_price"),
        F.max(price).alias("high_price"),
        (sqrt(variance) * num_sigmas + tolerance).alias("reach"),
    ]
    is_inlier = within_bounds("price")
    has_one_price = col("low_price") == col("high_price")
    has_converged = has_one_price | (
        within_bounds("low_price") & within_bounds("high_price")
    )

    histogram = checkpoint(
        _get_priced_invoices(invoices).groupBy(PRODUCT, "price").count()
    )
    hot_products = HotKeys.find(histogram, [PRODUCT])
    initial_stats = histogram.groupBy(PRODUCT).agg(
        F.sum(frequency).alias("all_rows"), mean_price
    )
    inliers = hot_products.join(histogram, initial_stats)
    converged = []
    for iteration in itertools.count():
        stats = checkpoint(inliers.groupBy(PRODUCT, "all_rows").agg(*aggregates))
        converged.append(
            stats.filter(has_converged).withColumn("rounds", lit(iteration))
        )
        unconverged = stats.filter(~has_converged).select(
            PRODUCT, "all_rows", "mean_price", "reach"
        )
        if unconverged.isEmpty():
            break
        inliers = hot_products.join(inliers.select(histogram.columns), unconverged)
        inliers = checkpoint(inliers.filter(is_inlier))
    removed_rows = (col("all_rows") - col("kept_rows")).alias("removed_rows")
    return union_all(converged).select(
        PRODUCT,
        "kept_rows",
        removed_rows,
        "rounds",
        "mean_price",
        "low_price",
        "high_price",
    )
