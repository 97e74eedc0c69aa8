"""Helpers for reading streaming sources and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from invoicemill.functions import utc
from invoicemill.schemas import RAW_SCHEMA
from invoicemill.session import scratch_scope, get_shuffle_partitions, with_settings
from invoicemill.sources import files
from invoicemill.sources.layers import write_layer

FILES_PER_BATCH = 10_000
# Each shuffle partition commits its own state store in every batch, however small the state is.
MAX_STORES_FOR_SMALL_STATE = 16
# For state that grows with the data and would not fit in the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The row count is only a metric, and tracking it costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files at `path` as a stream, processing any backlog in bounded batches."""
    if files.is_file(spark, path):
        # The file source needs a directory or a glob, so match the single file with a glob.
        directory, _, name = path.rpartition("/")
        path = f"{directory or '.'}/{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def read_export_stream(
    spark: SparkSession, directory: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the CSV exports in a directory as a stream of raw rows with a `received_at` column.

    The stream fails if a file's header does not match the raw columns in name and order.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    exports = reader.csv(directory, header=True, enforceSchema=False)
    return exports.select(
        "*", col("_metadata.file_modification_time").alias("received_at")
    )


def batch_time(run_time: utc.TimestampLike | None) -> Column:
    """Return `run_time` if given, otherwise the batch timestamp, which is stable across replays."""
    return current_timestamp() if run_time is None else utc.as_timestamp(run_time)


def build_stream_writer(
    df: DataFrame, state: str, every: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints to `state`, so the query can resume after a restart.

    `every` is the trigger interval, e.g. "10 minutes"; if unset, process available data and stop.
    """
    writer = df.writeStream.option("checkpointLocation", state)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    state: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its ID. The last batch may be replayed on restart.

    Scratch tables created by the handler are removed after each batch.
    """

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return (
        build_stream_writer(df, state, every)
        .outputMode(mode)
        .foreachBatch(handle_with_cleanup)
        .start()
    )


def overwrite_each_batch(
    totals: DataFrame, table: str, state: str, every: str | None
) -> StreamingQuery:
    """Overwrite a table after each batch with an aggregate whose size its time range bounds."""
    writer = build_stream_writer(totals, state, every).outputMode("complete")
    num_partitions = min(
        get_shuffle_partitions(totals.sparkSession), MAX_STORES_FOR_SMALL_STATE
    )
    with with_settings(
        totals.sparkSession, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        return writer.foreachBatch(
            lambda batch_df, _: write_layer(batch_df, table)
        ).start()
