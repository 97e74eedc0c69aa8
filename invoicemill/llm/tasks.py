"""Helpers for running vectorised code in Spark tasks with bounded memory and disk usage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from invoicemill.functions import ColumnOrName, as_column
from invoicemill.llm.arrays import (
    BATCH_BYTES,
    as_binary_array,
    bounded_slices,
    byte_lengths,
    flatten_bytes,
)
from invoicemill.session import (
    materialize_result,
    scratch_scope,
    get_shuffle_partitions,
    with_default_conf,
)

_CELLS_PER_BLOCK = 1 << 15
_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Each batch sent to Python exists in several copies, all outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def to_valid_utf8(text: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, and null with an empty string."""
    return make_valid_utf8(text_or_empty(text))


def map_text_batches(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func`, which returns one value per text, to size-bounded batches of non-null texts."""

    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in bounded_slices(byte_lengths(texts), batch_bytes):
                yield func(texts[part])

    return arrow_udf(apply_in_batches, return_type)(text)


def sum_partition_counts(
    rows: DataFrame,
    count_func: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the count arrays of length `size` that `count_func` yields for each partition of `rows`.

    Counts are pre-aggregated per partition and then reduced per block on the executors, so only
    the final sum is collected to the driver.
    """
    bounds = np.append(np.arange(0, size, _CELLS_PER_BLOCK), size)
    schema = "block long, counts binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for counts in count_func(batches):
            total += counts
        blocks = as_binary_array(total, bounds)
        yield pa.record_batch({"block": np.arange(len(blocks)), "counts": blocks})

    def sum_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                flatten_bytes(batch["counts"])[0]
                .view(np.int64)
                .reshape(len(batch), -1)
                .sum(0)
            )
        yield pa.record_batch(
            {"block": batch["block"][:1], "counts": [total.tobytes()]}
        )

    spark = rows.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    partial_sums = rows.coalesce(num_partitions).mapInArrow(sum_partition, schema)
    total = np.zeros(size, np.int64)
    for block, counts in (
        partial_sums.groupBy("block").applyInArrow(sum_block, schema).collect()
    ):
        total[bounds[block] : bounds[block + 1]] = np.frombuffer(counts, np.int64)
    return total


@contextmanager
def scratch_steps(spark: SparkSession) -> Iterator[None]:
    """Open a scope for steps that each write a scratch table, and clean up all their files.

    A step's shuffle files are deleted once its table is written; the tables are deleted on exit.
    """
    with with_default_conf(spark, _LOW_DISK_SETTINGS), scratch_scope(spark):
        yield


def run_with_scratch_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Run `build` with the cleanup of `scratch_steps`, keeping only its result's scratch table."""
    with with_default_conf(spark, _LOW_DISK_SETTINGS):
        return materialize_result(spark, build)


def pack_rows(rows: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    aliased = (as_column(value).alias(name) for name, value in columns.items())
    return rows.select(struct("*").alias("row"), *aliased)


def unpack_rows(rows: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Reverse `pack_rows`: flatten the `row` struct, adding or replacing `columns`."""
    fields = {
        name.lower() if name.lower() in columns else name: col("row")[name]
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(as_column(x).alias(name) for name, x in (fields | columns).items())
    )
