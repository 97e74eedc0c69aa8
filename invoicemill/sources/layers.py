"""Parquet layer I/O: validated reads, appends, and full or partition-level overwrites."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from invoicemill.schemas import INVOICE_SCHEMA, enforce_schema
from invoicemill.session import run_concurrently
from invoicemill.sources import files, keyed

log = logging.getLogger(__name__)

_SPARK_PART_FILE_GLOB = "part-*-*-*-*-*-*c[0-9][0-9][0-9].*"


class IncompleteLayerError(RuntimeError):
    """Raised when a write to a layer is still in progress or was interrupted."""


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a completed full-layer write."""
    return files.exists(spark, f"{path}/_SUCCESS")


def is_update_in_progress(spark: SparkSession, path: str) -> bool:
    """Return whether a `changing` block has started on a layer but not completed."""
    marker_path = f"{path}/_changing.json"
    return files.exists(spark, marker_path) and files.read_json(spark, marker_path)


@contextmanager
def changing(spark: SparkSession, path: str) -> Iterator[None]:
    """Mark a layer as being updated, so reads fail until this block or a later one succeeds."""
    files.write_json(spark, f"{path}/_changing.json", True)
    yield
    files.write_json(spark, f"{path}/_changing.json", False)


def _is_missing_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether a directory has Spark part files but no `_SUCCESS` marker.

    Excludes streaming output, which uses a metadata log instead, and individual partition
    directories, which never have a marker.
    """
    if is_write_complete(spark, path) or files.exists(spark, f"{path}/_spark_metadata"):
        return False
    is_partition = "=" in path.rstrip("/").rpartition("/")[2]
    return not is_partition and files.has_glob_match(spark, path, _SPARK_PART_FILE_GLOB)


def _has_uncommitted_write(spark: SparkSession, path: str) -> bool:
    if _is_missing_success_marker(spark, path) or is_update_in_progress(spark, path):
        return True
    staging_path = f"{path}/_temporary"
    if not files.exists(spark, staging_path):
        return False
    # A task marked as lost can outlive its job and recreate the job's staging directory.
    is_zombie_task_output = is_write_complete(spark, path) and files.list_names(
        spark, staging_path
    ) == ["0"]
    return not is_zombie_task_output


def read_layer(
    spark: SparkSession,
    path: str,
    schema: StructType = INVOICE_SCHEMA,
    finished: bool = True,
) -> DataFrame:
    """Read a layer and validate it against `schema`.

    Raises `IncompleteLayerError` if the layer has an uncommitted write. Pass `finished=False` to
    skip that check when resuming the write.
    """
    if finished and _has_uncommitted_write(spark, path):
        raise IncompleteLayerError(f"{path} holds a write that has not been committed")
    df = spark.read.parquet(path)
    log.info("reading %s as %s", path, df.schema.simpleString())
    if keyed.get_bucket_count(spark, path):
        df = keyed.read(spark, path, df.schema)
    return enforce_schema(df, schema, path)


def write_layer(rows: DataFrame, path: str, num_files: int | None = None) -> DataFrame:
    """Overwrite `path` with `rows` and read the result back.

    Keeps the existing partitioning unless `num_files` is set, which repartitions the rows evenly.
    """
    log.info("writing %s", path)
    writer = rows.write
    if num_files is not None:
        writer = rows.repartition(num_files).write.option("maxRecordsPerFile", 0)
    writer.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_buckets(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a layer with `rows` partitioned by `bucket` and read the result back."""
    spark = rows.sparkSession
    writer = rows.hint("rebalance", "bucket").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy="bucket")
    if not files.has_glob_match(spark, path, "bucket=*"):
        write_layer(rows.drop("bucket").limit(0), f"{path}/bucket=0")
    return spark.read.schema(rows.schema).parquet(path)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, buckets: Iterable[int]
) -> DataFrame:
    """Read the given buckets from a layer written by `write_buckets`."""
    df = spark.read.schema(f"{schema.toDDL()}, bucket int").parquet(path)
    return df.filter(col("bucket").isin(list(buckets))).drop("bucket")


def append_layer(
    rows: DataFrame, path: str, partition_columns: Sequence[str] = ()
) -> None:
    """Append `rows` to a layer as new files."""
    log.info("appending to %s", path)
    writer = rows.write.options(**files.isolated_attempt_options())
    writer.parquet(path, mode="append", partitionBy=list(partition_columns))


def write_partitions(rows: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
    log.info("writing partitions of %s", path)
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(columns))


def replace_partitions(
    rows: DataFrame, path: str, columns: Sequence[str], partitions: Iterable[tuple]
) -> None:
    """Overwrite the listed partitions with `rows`. Every row must belong to one of them.

    A listed partition that receives no rows is written as an empty table to preserve its schema.
    """
    spark = rows.sparkSession
    partition_paths = [
        "/".join(
            [path, *(f"{column}={value}" for column, value in zip(columns, values))]
        )
        for values in partitions
    ]
    old_files = run_concurrently(
        spark, (partial(files.any_entry, spark, x) for x in partition_paths)
    )
    write_partitions(rows, path, columns)

    def was_written(partition_path: str, old_file: str | None) -> bool:
        if old_file is None:
            return files.any_entry(spark, partition_path) is not None
        return not files.exists(spark, old_file)

    def truncate_if_unwritten(partition_path: str, old_file: str | None) -> None:
        if not was_written(partition_path, old_file):
            write_layer(empty_df, partition_path)

    empty_df = spark.read.schema(rows.drop(*columns).schema).parquet()
    run_concurrently(
        spark,
        (partial(truncate_if_unwritten, *x) for x in zip(partition_paths, old_files)),
    )
