"""Deterministic sampling of invoices for manual audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from invoicemill.operators.skew import salted_join
from invoicemill.schemas import KEY, TOTAL


def stratified_sample(
    invoices: DataFrame, fraction: float = 0.01, min_samples: int = 50, seed: int = 0
) -> DataFrame:
    """Sample `fraction` of each category, oversampling small ones to about `min_samples` rows.

    The inverse-probability `weight` column corrects for oversampling. Selection uses a hash of the
    invoice number, so row order and task retries do not affect the sample.
    """
    stratum_sizes = invoices.groupBy("category").agg(count("*").alias("stratum_rows"))
    probability = least(
        lit(1.0), greatest(lit(fraction), min_samples / col("stratum_rows"))
    )
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), KEY), 11) / 2**53
    return (
        salted_join(invoices, stratum_sizes, ["category"])
        .filter(normalized_hash < probability)
        .select(
            KEY, "category", TOTAL, "stratum_rows", (1 / probability).alias("weight")
        )
    )
