"""Reconcile the published warehouse tables with their sources in the lake.

The six loads do not share a transaction, and the tables can be edited manually. Row counts and
control totals miss modified strings and swapped values, so a checksum of all rows is compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when, xxhash64, zeroifnull

from invoicemill.operators.frames import union_all
from invoicemill.plans.publish import read_sources
from invoicemill.sources.warehouse import Warehouse


class WarehouseMismatchError(RuntimeError):
    """A published table differs from its source in the lake."""


def _row_hashes(df: DataFrame, is_source: bool) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20, 0)")
    return df.select(lit(is_source).alias("is_source"), row_hash.alias("row_hash"))


def compare_published(
    spark: SparkSession, processed: str, gold: str, warehouse: Warehouse
) -> DataFrame:
    """Return each table's lake and warehouse row counts, and whether the checksums match.

    The checksum is an order-independent sum of row hashes, so no rows are shuffled or joined.
    """
    is_source = col("is_source")
    checksum_diff = F.sum(when(is_source, col("row_hash")).otherwise(-col("row_hash")))
    comparisons = []
    for (schema, table), source in read_sources(spark, processed, gold).items():
        # Cast to the source types, since the warehouse may store a column as a wider type.
        cast_columns = (
            col(field.name).try_cast(field.dataType) for field in source.schema
        )
        published = (
            warehouse.read(schema, table).select(*cast_columns).toDF(*source.columns)
        )
        hashes = _row_hashes(source, True).union(_row_hashes(published, False))
        comparisons.append(
            hashes.agg(
                lit(schema).alias("schema_name"),
                lit(table).alias("table_name"),
                count_if(is_source).alias("source_rows"),
                count_if(~is_source).alias("published_rows"),
                (zeroifnull(checksum_diff) == 0).alias("is_equal"),
            )
        )
    return union_all(comparisons)


def verify_published(
    spark: SparkSession, processed: str, gold: str, warehouse: Warehouse
) -> None:
    """Raise `WarehouseMismatchError` if any of the six warehouse tables differs from its source."""
    mismatches = compare_published(spark, processed, gold, warehouse).filter(
        "NOT is_equal"
    )
    names = sorted(
        f"{row.schema_name}.{row.table_name}" for row in mismatches.collect()
    )
    if names:
        raise WarehouseMismatchError(
            f"these tables differ from the lake: {', '.join(names)}"
        )
