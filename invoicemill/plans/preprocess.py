"""Stage 1: parse CSV exports into the typed, unvalidated preprocessed layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from invoicemill.operators import csv_lines, mending
from invoicemill.operators.preprocess import parse_invoices
from invoicemill.session import write_scratch_table
from invoicemill.sources.exports import number_lines, read_export, read_lines
from invoicemill.sources.files import require_no_overlap
from invoicemill.sources.layers import write_layer
from invoicemill.sources.quarantine import Quarantine

MALFORMED_LINE = "malformed_line"


def preprocess(
    spark: SparkSession,
    export: str,
    preprocessed: str,
    num_files: int | None = None,
    mend: bool = False,
    run_time: datetime | None = None,
) -> DataFrame:
    """Parse a CSV export and overwrite the preprocessed layer. Unparseable values become null.

    If `mend` is set, raw values such as `12,50` and `3 pcs` are repaired before parsing.
    """
    require_no_overlap(spark, export, preprocessed)
    raw_df = read_export(spark, export)
    typed_df = parse_invoices(
        mending.repair_raw_values(raw_df) if mend else raw_df, run_time=run_time
    )
    return write_layer(typed_df, preprocessed, num_files)


def read_landing_folder(
    spark: SparkSession, folder: str, refused_report: str
) -> DataFrame:
    """Read raw rows from CSV files whose headers may differ, with the source path as `file_id`.

    Files with missing or duplicate raw columns in the header are rejected and listed, with the
    reason, in a table at `refused_report`. Zero-byte files are skipped.
    """
    require_no_overlap(spark, folder, refused_report)
    lines = read_lines(spark, folder)
    headers = write_scratch_table(csv_lines.parse_headers(lines))
    rejected_files = headers.filter("NOT accepted").select(
        *csv_lines.HEADER_REPORT_COLUMNS
    )
    write_layer(rejected_files, refused_report)
    return csv_lines.parse_records(lines, headers)


def preprocess_drop(
    spark: SparkSession,
    folder: str,
    preprocessed: str,
    refused_report: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Preprocess a folder of CSV files using each file's own header, and report rejected files."""
    require_no_overlap(spark, folder, preprocessed)
    typed_df = parse_invoices(
        read_landing_folder(spark, folder, refused_report), run_time=run_time
    )
    return write_layer(typed_df, preprocessed)


def quarantine_malformed(
    lines: DataFrame, quarantine: str, run_time: datetime
) -> DataFrame:
    """Quarantine and return lines that a permissive CSV read would pad, truncate or misparse."""
    malformed_lines = csv_lines.find_malformed_lines(
        lines, csv_lines.parse_headers(lines)
    )
    quarantine_store = Quarantine(lines.sparkSession, quarantine)
    return quarantine_store.replace_set(malformed_lines, run_time, MALFORMED_LINE)


def inspect_drop(
    spark: SparkSession, folder: str, quarantine: str, run_time: datetime
) -> DataFrame:
    """Quarantine the malformed lines of a folder of CSV files, with their path and line number."""
    require_no_overlap(spark, folder, quarantine)
    return quarantine_malformed(
        number_lines(read_lines(spark, folder)), quarantine, run_time
    )
