"""Heavy-hitter detection for key values such as placeholders and high-volume customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, try_divide, xxhash64

KEY_COLUMNS = ("invoiceno", "stockcode", "customerid")
BUCKETS_PER_FREQUENT_VALUE = 32


def find_frequent_keys(
    raw_df: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_share: float = 0.002
) -> DataFrame:
    """Return the non-empty values that occur in at least `min_share` of all rows, with counts.

    Most keys are unique, so a direct count would shuffle all of them. Instead, a first pass counts
    hash buckets, like one row of a count-min sketch. A frequent value's bucket must also be
    frequent, and a column has at most 1 / `min_share` such buckets. The second pass counts only
    the values in those buckets.
    """
    total_rows = raw_df.count()
    is_frequent = try_divide("count", lit(total_rows)) >= min_share
    num_buckets = int(BUCKETS_PER_FREQUENT_VALUE / min_share)
    key_values = (
        raw_df.unpivot([], list(columns), "column_name", "key_value")
        .filter(col("key_value") != "")
        .withColumn("bucket", pmod(xxhash64("key_value"), lit(num_buckets)))
    )
    frequent_buckets = (
        key_values.groupBy("column_name", "bucket").count().filter(is_frequent)
    )
    return (
        key_values.join(
            broadcast(frequent_buckets), ["column_name", "bucket"], "left_semi"
        )
        .groupBy("column_name", "key_value")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "estimated_rows")
        .withColumn("total_rows", lit(total_rows).cast("long"))
    )
