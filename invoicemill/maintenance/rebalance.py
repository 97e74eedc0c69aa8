"""Rebalance a layer into evenly sized files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part

from invoicemill.sources.files import require_no_overlap
from invoicemill.sources.layers import read_layer, write_layer


def rebalance(
    spark: SparkSession, layer: str, target: str, num_files: int
) -> DataFrame:
    """Rewrite a layer as `num_files` evenly sized files and return its rows with their `file_no`.

    Uses round-robin partitioning, so key skew does not affect file sizes.
    """
    require_no_overlap(spark, layer, target)
    stored = write_layer(read_layer(spark, layer), target, num_files)
    file_no = split_part(col("_metadata.file_name"), lit("-"), lit(2)).cast("int")
    return stored.select(file_no.alias("file_no"), "*")
