"""Readers for raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from invoicemill.schemas import CSV_LINE_SCHEMA, RAW_SCHEMA, enforce_schema
from invoicemill.session import write_scratch_table


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's raw columns as strings, matching headers regardless of case and order.

    All files must have the same header. A mismatch fails the read, whereas Spark's default would
    put values in the wrong columns. Use `read_lines` for files with different headers.
    """
    raw_df = spark.read.csv(path, header=True, enforceSchema=False)
    return enforce_schema(
        raw_df.toDF(*(name.lower() for name in raw_df.columns)), RAW_SCHEMA, path
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the lines of all files as `file_id` (the path), `line_no` and `line_text`.

    Large files are read in parallel blocks, so `line_no` is only a sort key within a file: a
    (block, position) struct that is not stable across scans. See `number_lines`.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True)
    sort_key = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
    )
    return lines.select("_metadata.file_path", sort_key, "value").toDF(
        *CSV_LINE_SCHEMA.names
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the output of `read_lines` from 1 per file, without shuffling a file to one task."""
    # Positions depend on how blocks are packed into tasks, so materialize one scan for all readers.
    materialized_df = write_scratch_table(
        lines.select("file_id", "line_no.*", "line_text")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    offsets = (
        materialized_df.groupBy("file_id", "block")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_id",
            "block",
            (cumulative_lines - col("last_position")).alias("offset"),
        )
    )
    line_no = (col("position") + col("offset")).alias("line_no")
    return materialized_df.join(offsets, ["file_id", "block"]).select(
        "file_id", line_no, "line_text"
    )
