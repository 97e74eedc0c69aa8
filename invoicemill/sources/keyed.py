"""Layers bucketed by invoice number, so Spark can join on that key without shuffling them.

Use this layout only for validated invoices, whose unique keys distribute evenly across buckets.
Other readers see plain Parquet files. Spark only reads bucket specs from its catalog, so each layer
stores its bucket count in a metadata file and is temporarily registered as an external table while
it is being opened or written.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from invoicemill.schemas import KEY
from invoicemill.session import get_shuffle_partitions
from invoicemill.sources import files


def get_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return a layer's bucket count, or None if it is not bucketed."""
    metadata_path = _bucket_metadata_path(path)
    return (
        files.read_json(spark, metadata_path)["buckets"]
        if files.exists(spark, metadata_path)
        else None
    )


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a layer with a known schema, preserving any bucketing."""
    buckets = get_bucket_count(spark, path)
    if buckets is None:
        return spark.read.schema(schema).parquet(path)
    with _as_temp_table(spark, path, schema, buckets) as table:
        return spark.table(table)


def lay_out(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a layer with `rows`, using one bucket per shuffle partition, and read it back.

    The output of a shuffle join on the invoice number is not shuffled again.
    """
    buckets = get_shuffle_partitions(rows.sparkSession)
    replace(rows.repartition(buckets, KEY), path, buckets)
    return read(rows.sparkSession, path, rows.schema)


def replace(rows: DataFrame, path: str, buckets: int) -> None:
    """Overwrite a layer with rows that are already partitioned by bucket."""
    with _as_temp_table(rows.sparkSession, path, rows.schema, buckets) as table:
        rows.write.insertInto(table, overwrite=True)
    files.write_json(
        rows.sparkSession, _bucket_metadata_path(path), {"buckets": buckets}
    )


def append(rows: DataFrame, path: str, buckets: int) -> None:
    """Append rows to a layer, writing one new file per bucket."""
    with _as_temp_table(rows.sparkSession, path, rows.schema, buckets) as table:
        rows.repartition(buckets, KEY).write.insertInto(table)


def _bucket_metadata_path(path: str) -> str:
    return f"{path}/_buckets.json"


@contextmanager
def _as_temp_table(
    spark: SparkSession, path: str, schema: StructType, buckets: int
) -> Iterator[str]:
    table = f"invoicemill_{uuid.uuid4().hex}"
    options = ", ".join(
        f"'{name}' '{value}'"
        for name, value in files.isolated_attempt_options().items()
    )
    files.make_folder(spark, path)
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet OPTIONS ({options}) "
        f"CLUSTERED BY ({KEY}) INTO {buckets:d} BUCKETS LOCATION :location",
        {"location": files.qualify_path(spark, path)},
    )
    try:
        yield table
    finally:
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE {table}")
