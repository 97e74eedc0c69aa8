"""Read, parse and validate CSV files, tracking each invoice's source file and line number."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from invoicemill.operators import csv_lines
from invoicemill.operators.preprocess import parse_invoices
from invoicemill.operators.rules import (
    is_rejected,
    violated_rule_names,
    build_row_rules,
)
from invoicemill.operators.validation import build_all_rules, flag_duplicates
from invoicemill.schemas import INVOICE_COLUMNS, KEY, TOTAL
from invoicemill.session import run_concurrently, scratch_scope
from invoicemill.sources.exports import number_lines, read_lines
from invoicemill.sources.files import require_disjoint_paths
from invoicemill.sources.layers import write_layer
from invoicemill.sources.quarantine import Quarantine

REJECTED_LINE = "rejected_line"
_LINEAGE_COLUMNS = ("file_id", "line_no")


def load_lines(
    lines: DataFrame, processed: str, quarantine: str, run_time: datetime
) -> DataFrame:
    """Overwrite the processed layer from raw CSV lines and return each line's status as `fate`.

    Skipped lines are `blank`, `refused_file` or `header`. Records are `rejected` or `loaded`, and
    include their invoice number, total and violated rules (`reasons`). Invoice numbers must be
    unique across all accepted files. The layer stores each invoice's source file and line number;
    the `rejected_line` quarantine set also stores the raw text. Record statuses are read back from
    these two outputs.
    """
    spark = lines.sparkSession
    rules = build_all_rules(run_time)
    parsed_lines = csv_lines.parse_all_lines(lines)
    records = parsed_lines.filter(isnull("skipped_as"))
    flagged_df = flag_duplicates(
        parse_invoices(records, *_LINEAGE_COLUMNS, "line_text", run_time=run_time)
    )
    valid_df = flagged_df.filter(~is_rejected(rules)).select(
        *INVOICE_COLUMNS, *_LINEAGE_COLUMNS
    )
    invalid_df = flagged_df.filter(is_rejected(rules)).select(
        *_LINEAGE_COLUMNS, "line_text", KEY, TOTAL, violated_rule_names(rules)
    )
    loaded_df, rejected_df = run_concurrently(
        spark,
        [
            lambda: write_layer(valid_df, processed),
            lambda: Quarantine(spark, quarantine).replace_set(
                invalid_df, run_time, REJECTED_LINE
            ),
        ],
    )
    skipped_df = parsed_lines.select(
        *_LINEAGE_COLUMNS, col("skipped_as").alias("fate")
    ).filter(isnotnull("fate"))
    warnings = violated_rule_names(build_row_rules(run_time))
    return (
        loaded_df.select(
            *_LINEAGE_COLUMNS, lit("loaded").alias("fate"), KEY, TOTAL, warnings
        )
        .union(
            rejected_df.select(
                *_LINEAGE_COLUMNS, lit("rejected"), KEY, TOTAL, "reasons"
            )
        )
        .unionByName(skipped_df, allowMissingColumns=True)
    )


def trace_drop(
    spark: SparkSession,
    folder: str,
    processed: str,
    quarantine: str,
    trace: str,
    run_time: datetime,
) -> DataFrame:
    """Parse and validate a folder of CSV files, and write each line's status to `trace`."""
    require_disjoint_paths(spark, folder, processed, quarantine, trace)
    with scratch_scope(spark):
        lines = number_lines(read_lines(spark, folder))
        return write_layer(load_lines(lines, processed, quarantine, run_time), trace)
