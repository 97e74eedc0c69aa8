"""Tests that every input line gets a status and every stored record references its source line."""

from pyspark.sql.functions import substring_index

from invoicemill.plans.lineage import REJECTED_LINE, trace_drop
from invoicemill.schemas import INVOICE_COLUMNS, KEY, RAW_COLUMNS
from invoicemill.sources.quarantine import Quarantine
from tests.building import RUN_TIME, csv_text, raw_row
from tests.comparing import assert_rows_equal


def with_file_name_as_id(df):
    return df.withColumn("file_id", substring_index("file_id", "/", -1))


def test_traces_every_line_across_files(spark, tmp_path):
    file_contents = {
        "a": "  \n"
        + csv_text([raw_row("1"), raw_row("2"), raw_row("3", customerid=None)]),
        "b": csv_text([raw_row("2", quantity="-4")], reversed(RAW_COLUMNS)),
        "c": csv_text([raw_row("1")], RAW_COLUMNS[:-1]) + "\n",
    }
    (tmp_path / "drop").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "drop" / name).write_text(text)
    input_path, processed_path, quarantine_path, trace_path = (
        str(tmp_path / x) for x in ("drop", "layer", "sets", "trace")
    )
    assert_rows_equal(
        with_file_name_as_id(
            trace_drop(
                spark, input_path, processed_path, quarantine_path, trace_path, RUN_TIME
            )
        ),
        [
            ("a", 1, "blank", None, None, None),
            ("a", 2, "header", None, None, None),
            ("a", 3, "loaded", "1", 8.0, ""),
            ("a", 4, "rejected", "2", 8.0, "duplicates_invoice"),
            ("a", 5, "loaded", "3", 8.0, "null_rows"),
            ("b", 1, "header", None, None, None),
            ("b", 2, "rejected", "2", -2.0, "duplicates_invoice,negative_values"),
            ("c", 1, "refused_file", None, None, None),
            ("c", 2, "refused_file", None, None, None),
            ("c", 3, "blank", None, None, None),
        ],
    )
    processed_df = with_file_name_as_id(spark.read.parquet(processed_path))
    assert processed_df.columns == [*INVOICE_COLUMNS, "file_id", "line_no"]
    assert_rows_equal(
        processed_df.select(KEY, "file_id", "line_no"), [("1", "a", 3), ("3", "a", 5)]
    )
    rejected_df = with_file_name_as_id(
        Quarantine(spark, quarantine_path).read_set(RUN_TIME, REJECTED_LINE)
    )
    assert_rows_equal(
        rejected_df.select("file_id", "line_no", "line_text"),
        [
            ("a", 4, file_contents["a"].splitlines()[3]),
            ("b", 2, file_contents["b"].splitlines()[1]),
        ],
    )
