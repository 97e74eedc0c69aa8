"""Tests for CSV field splitting against a character-by-character reference parser."""

from itertools import product

from pyspark.sql.functions import col

from invoicemill.functions.csv_fields import split_values


def parse_first_field(line: str) -> tuple[str, int]:
    """Return the value and end offset of the first field in the line."""
    end, unescaped = 0, ""
    if line.startswith('"'):
        end = 1
        while end < len(line) and line[end] != '"':
            end += line[end : end + 2] in ('\\"', "\\\\")
            unescaped, end = unescaped + line[end], end + 1
        if line[end + 1 : end + 2] in ("", ","):
            return unescaped, end + 1
    end = f"{line},".index(",", end)
    return line[:end], end


def values(line: str) -> list[str]:
    value, end = parse_first_field(line)
    return [value, *values(line[end + 1 :])] if end < len(line) else [value]


def test_split_values_matches_reference_on_quotes_commas_and_backslashes(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('é",\\', repeat=length)
    ]
    lines.append(f'a,"{"b," * 200_000}",c')
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    actual = dict(lines_df.select("line", split_values(col("line"))).collect())
    assert actual == {line: values(line) for line in lines}
