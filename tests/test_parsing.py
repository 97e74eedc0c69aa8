"""The readers of raw text against slower, plainer ones. All texts are made up for the tests."""

from itertools import product

from pyspark.sql.functions import col, element_at, transform

from invoicemill.functions import parsing
from invoicemill.functions.csv_fields import (
    has_unclosed_quote,
    split_fields,
    split_values,
)
from tests.comparing import assert_rows_equal

BLANKS = ["", " ", "\t", "\x7f"]


def texts(spark, *parts):
    """Return a DataFrame of strings built from the Cartesian product of the parts."""
    return spark.createDataFrame(
        [("".join(tokens),) for tokens in product(*parts)], "text string"
    )


def test_parse_int_matches_non_ansi_spark_cast(spark, foreign_session):
    integer_parts = ["", "0", "12", "2147483647", "2147483648", "000000000000007"]
    fractions = ["", ".", ".5", ".5.", ",5"]
    suffixes = ["", "e2", "d", " x"]
    numbers_df = texts(
        spark, BLANKS, ["", "+", "-"], integer_parts, fractions, suffixes, BLANKS
    )
    text = col("text")
    spark_cast = text.cast("int")
    assert_rows_equal(
        numbers_df.select(text, parsing.parse_int(text)),
        numbers_df.select(text, spark_cast),
    )


def test_parse_timestamp_matches_spark_cast_in_utc(spark):
    dates = [
        "2024",
        "2024-3",
        "2024-03-09",
        "24-03-09",
        "2024-02-30",
        "2024-",
        "3/9/2024",
    ]
    times = [
        "",
        "T",
        " 14",
        "T14:05:06",
        " 14:5:6.1234567",
        " 24:00:00",
        " 14:05:",
        "  14:05",
    ]
    times += [" 14:05"]
    zones = ["", "Z", "+02:00", " UTC", " Europe/Paris", "x"]
    timestamps_df = texts(spark, BLANKS, dates, times, zones, BLANKS)
    text = col("text")
    assert_rows_equal(
        timestamps_df.select(text, parsing.parse_timestamp(text)),
        timestamps_df.select(text, text.try_cast("timestamp")),
    )


def reference_parse_line(line: str) -> tuple[list[str | None], bool]:
    """Parse a CSV line and return its values and whether it has an unclosed quote."""
    values, start = [], 0
    while start <= len(line):
        pos, unescaped = start, ""
        is_quoted = line.startswith('"', start)
        if is_quoted:
            pos += 1
            while pos < len(line) and line[pos] != '"':
                pos += line[pos : pos + 2] in ('\\"', "\\\\")
                unescaped += line[pos]
                pos += 1
            if pos == len(line):
                return [*values, unescaped or None], True
        end = (line + ",").index(",", pos)
        values.append(
            (unescaped if is_quoted and end == pos + 1 else line[start:end]) or None
        )
        start = end + 1
    return values, False


def test_csv_splitting_matches_reference_on_all_short_lines(spark):
    lines_df = texts(spark, *[["", "a", ",", '"', "\\"]] * 6).distinct()
    text = col("text")
    is_unclosed = has_unclosed_quote(element_at(split_fields(text), -1))
    parsed_df = lines_df.select(
        text, transform(split_values(text), parsing.parse_text), is_unclosed
    )
    assert_rows_equal(
        parsed_df,
        [(row.text, *reference_parse_line(row.text)) for row in lines_df.collect()],
    )
