"""Audits of the raw export, before type casting masks its data quality issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    getbit,
    length,
    lit,
    nullif,
    regexp_extract,
    sequence,
    shiftleft,
    try_subtract,
    unix_micros,
    when,
)

from invoicemill.functions import utc
from invoicemill.functions.amounts import sum_or_zero
from invoicemill.functions.groups import most_frequent
from invoicemill.functions.parsing import parse_timestamp
from invoicemill.operators.mending import REPAIR_PATTERNS, repair_raw_values
from invoicemill.operators.preprocess import PARSERS, parse_column
from invoicemill.operators.running import max_before, with_running_aggregates
from invoicemill.schemas import RAW_COLUMNS


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each raw column's completeness, padding, cardinality, maximum length and mode."""
    value, row_count = col("value"), col("count")
    non_empty = nullif(value, lit(""))
    is_padded = value.startswith(" ") | value.endswith(" ")
    counts = raw.unpivot([], list(RAW_COLUMNS), "column_name", "value")
    counts = counts.groupBy("column_name", "value").count()
    # Report all seventeen columns even when the export is empty.
    column_names = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(RAW_COLUMNS))).alias("column_name")
    )
    return (
        counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(when(value.isNull(), row_count)).alias("null_count"),
            sum_or_zero(when(value == "", row_count)).alias("empty_count"),
            sum_or_zero(when(value != "", row_count)).alias("filled_count"),
            sum_or_zero(when(is_padded, row_count)).alias("padded_count"),
            count(non_empty).alias("distinct_count"),
            F.max(length(non_empty)).alias("max_length"),
            most_frequent(non_empty, "count").alias("top_value"),
            F.max(when(value != "", row_count).otherwise(0)).alias("top_count"),
        )
    )


def find_cast_failures(raw: DataFrame) -> DataFrame:
    """Count occurrences of each raw value that casts to null or unknown."""
    failures = raw.select(
        *(when(parse_column(name).isNull(), col(name)).alias(name) for name in PARSERS)
    )
    return (
        failures.unpivot([], list(PARSERS), "column_name", "raw_value")
        .filter(col("raw_value") != "")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )


def suggest_value_repairs(raw: DataFrame) -> DataFrame:
    """Return `find_cast_failures` rows with a parseable `mended_value`, or null if unrepairable."""
    failures = find_cast_failures(raw).withColumns(
        dict.fromkeys(REPAIR_PATTERNS, col("raw_value"))
    )
    repaired = [
        when((col("column_name") == name) & parse_column(name).isNotNull(), col(name))
        for name in REPAIR_PATTERNS
    ]
    return repair_raw_values(failures).select(
        "column_name",
        "raw_value",
        coalesce(*repaired).alias("mended_value"),
        "row_count",
    )


def find_number_gaps(raw: DataFrame) -> DataFrame:
    """Find ranges of missing invoice numbers between existing ones.

    Numbers are packed into 64-bit bitmaps before the shuffle. They are nearly contiguous, so
    this greatly reduces the number of rows to sort.
    """
    number = regexp_extract("invoiceno", r"\A *([0-9]{1,18}) *\z", 1)
    bitmaps = (
        raw.select(nullif(number, lit("")).cast("long").alias("number"))
        .filter(col("number") > 0)
        .groupBy((col("number") - col("number") % 64).alias("base"))
        .agg(bit_or(expr("shiftleft(1L, int(number % 64))")).alias("bits"))
    )
    max_number = col("base") + (length(F.bin("bits")) - 1)
    run_starts = col("bits").bitwiseAND(bitwise_not(shiftleft("bits", 1)))
    lower_bits = expr("bits & ~shiftleft(-1L, bit)")
    previous_number = when(lower_bits == 0, col("earlier")).otherwise(
        col("base") + (length(F.bin(lower_bits)) - 1)
    )
    return (
        with_running_aggregates(bitmaps, [], ["base"], earlier=max_before(max_number))
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(getbit(run_starts, col("bit")) == 1)
        .select(
            (previous_number + 1).alias("gap_start"),
            expr("base + bit - 1").alias("gap_end"),
        )
        .withColumn("missing_count", col("gap_end") - col("gap_start") + 1)
        .filter(col("missing_count") > 0)
    )


def summarize_late_arrivals(
    bronze: DataFrame, run_time: utc.TimestampLike, late_after_hours: int = 24
) -> DataFrame:
    """Count early rows, late rows and past months affected by late rows, per arrival date."""
    delay = col("delay")
    is_late = delay > late_after_hours * utc.MICROS_PER_HOUR
    sale_month = utc.month_start("sold_at")
    reopened_month = when(
        is_late & (sale_month < utc.month_start("received_at")), sale_month
    )
    delay_hours = expr(f"delay div {utc.MICROS_PER_HOUR}")
    return (
        bronze.withColumn("sold_at", parse_timestamp(col("invoicedate"), run_time))
        .withColumn(
            "delay", try_subtract(unix_micros("received_at"), unix_micros("sold_at"))
        )
        .groupBy(utc.day("received_at").alias("received_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(delay.isNull()).alias("unknown_rows"),
            count_if(delay < 0).alias("early_rows"),
            count_if(is_late).alias("late_rows"),
            F.max(when(is_late, delay_hours)).alias("max_delay_hours"),
            count_distinct(reopened_month).alias("months_reopened"),
        )
    )
