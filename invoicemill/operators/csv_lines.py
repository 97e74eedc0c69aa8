"""Line-level parsing of CSV exports: headers, records and malformed lines.

The input has one row per physical line, with `file_id`, `line_no` and `line_text`. Each file is
parsed using its own header, and large files are distributed across multiple tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from invoicemill.functions.csv_fields import (
    has_unclosed_quote,
    split_fields,
    split_values,
)
from invoicemill.functions.parsing import parse_text
from invoicemill.operators.skew import HotKeys, salted_join
from invoicemill.schemas import RAW_COLUMNS

HEADER_REPORT_COLUMNS = (
    "file_id",
    "missing_columns",
    "unexpected_columns",
    "repeated_columns",
    "accepted",
    "data_lines",
)


def _has_content() -> Column:
    return trim("line_text") != ""


def _to_sorted_string(names: Column) -> Column:
    return array_join(sort_array(names), ",")


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's header (its first non-blank line) and validate it against `RAW_COLUMNS`.

    Returns one row per file with `HEADER_REPORT_COLUMNS`, `header_no`, `header_text`, the parsed
    column `names` and, for accepted files, the number of repeated headers in `header_copies`.
    """
    has_content = _has_content()
    expected_names = lit(list(RAW_COLUMNS))
    names = col("names")
    duplicate_names = F.filter(
        expected_names, lambda name: size(names) - size(array_remove(names, name)) > 1
    )
    header_names = split_values(coalesce("header.line_text", lit("")))
    # A valid header must list every raw column, so only candidate headers are grouped by text.
    has_min_length = octet_length("line_text") >= len(",".join(RAW_COLUMNS))
    is_header_candidate = has_min_length & lower("line_text").contains(RAW_COLUMNS[0])
    return (
        lines_df.groupBy("file_id", when(is_header_candidate, col("line_text")))
        .agg(
            F.min(when(has_content, struct("line_no", "line_text"))).alias("first"),
            count_if(has_content).alias("lines"),
        )
        .groupBy("file_id")
        .agg(
            F.min("first").alias("header"),
            (min_by("lines", "first") - 1).alias("header_copies"),
            greatest(F.sum("lines") - 1, lit(0)).alias("data_lines"),
        )
        .select(
            "file_id",
            "data_lines",
            "header_copies",
            col("header.line_no").alias("header_no"),
            col("header.line_text").alias("header_text"),
            transform(header_names, lambda name: lower(parse_text(name))).alias(
                "names"
            ),
        )
        .withColumns(
            {
                "missing_columns": _to_sorted_string(
                    array_except(expected_names, names)
                ),
                "unexpected_columns": _to_sorted_string(
                    array_except(names, expected_names)
                ),
                "repeated_columns": _to_sorted_string(duplicate_names),
            }
        )
        .withColumn("accepted", concat("missing_columns", "repeated_columns") == "")
    )


def _get_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the non-blank lines after each file's header, joined to the header metadata."""
    is_data = _has_content() & (col("line_no") > col("header_no"))
    return salted_join(lines_df, headers_df, ["file_id"]).filter(is_data)


def _column_positions() -> Column:
    """Return the 1-based position of each raw column in the header's `names`."""
    expected_names = lit(list(RAW_COLUMNS))
    return transform(
        expected_names, lambda name: array_position("names", name).cast("int")
    )


def _with_raw_columns(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols` and the raw columns extracted from each line by `positions`."""
    raw_cols = [
        parse_text(try_element_at("values", get("positions", index))).alias(name)
        for index, name in enumerate(RAW_COLUMNS)
    ]
    return lines_df.withColumn("values", split_values(col("line_text"))).select(
        *passthrough_cols, *raw_cols
    )


def parse_records(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse every data line of the accepted files into `file_id` and the raw columns.

    Short lines are padded with nulls; extra fields and unknown columns are dropped. `headers_df`
    should be materialized. The lines are scanned once and line numbers are not needed: every line
    equal to its header is filtered out, then the repeated headers are added back.
    """
    accepted_df = headers_df.filter("accepted").withColumn(
        "positions", _column_positions()
    )
    layouts_df = accepted_df.select("file_id", "header_text", "positions")
    hot_files = HotKeys.among(accepted_df, ["file_id"], "data_lines")
    is_record = _has_content() & (col("line_text") != col("header_text"))
    repeated_headers_df = accepted_df.filter("header_copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "header_copies"))
    )
    data_lines_df = (
        hot_files.join(lines_df.drop("line_no"), layouts_df)
        .filter(is_record)
        .select("file_id", "positions", "line_text")
        .union(repeated_headers_df.select("file_id", "positions", "header_text"))
    )
    return _with_raw_columns(data_lines_df, "file_id")


def parse_all_lines(lines_df: DataFrame) -> DataFrame:
    """Return every line with its raw columns as in `parse_records`, or the reason it is skipped.

    `skipped_as` is the first match among `blank`, `refused_file` and `header`, otherwise null.
    """
    layouts_df = parse_headers(lines_df).select(
        "file_id",
        "header_no",
        when(col("accepted"), _column_positions()).alias("positions"),
    )
    skip_reason = (
        when(~_has_content().eqNullSafe(True), "blank")
        .when(isnull("positions"), "refused_file")
        .when(col("line_no") == col("header_no"), "header")
    )
    classified_df = salted_join(lines_df, layouts_df, ["file_id"]).withColumn(
        "skipped_as", skip_reason
    )
    return _with_raw_columns(classified_df, *lines_df.columns, "skipped_as")


def find_malformed_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Find lines a permissive read would pad, truncate or misparse, with their first `problem`."""
    layouts_df = headers_df.select(
        "file_id", "header_no", "header_text", size("names").alias("expected_count")
    )
    field_count_diff = col("field_count") - col("expected_count")
    problem = (
        when(col("line_text") == col("header_text"), "repeated_header")
        .when(has_unclosed_quote(element_at("fields", -1)), "open_quote")
        .when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
    )
    return (
        _get_data_lines(lines_df, layouts_df)
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn("field_count", size("fields"))
        # The explode blocks predicate pushdown, which would re-split the line for each condition.
        .withColumn("problem", explode(array(problem)))
        .filter(isnotnull("problem"))
        .select(
            "file_id",
            "line_no",
            "problem",
            "field_count",
            "expected_count",
            "line_text",
        )
    )
