"""Typing raw text, and reading it from CSV. The corrupted values are made up for the tests."""

import math

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from invoicemill.operators.preprocess import parse_invoices
from invoicemill.plans.preprocess import (
    inspect_drop,
    preprocess,
    preprocess_drop,
    read_landing_folder,
)
from invoicemill.schemas import (
    INVOICE_SCHEMA,
    KEY,
    RAW_COLUMNS,
    RAW_SCHEMA,
    TOTAL,
    SchemaError,
)
from tests.building import (
    RUN_TIME,
    utc_datetime,
    csv_text,
    create_df,
    make_invoice,
    raw_row,
)
from tests.comparing import assert_rows_equal

# Each case is (raw column, raw value, expected overrides to the default valid invoice).
TYPE_CAST_CASES = [
    ("quantity", "4.9", {"quantity": 4, TOTAL: 9.125}),
    ("quantity", "-4.9", {"quantity": -4, TOTAL: -3.125}),
    ("quantity", ".5", {"quantity": 0, TOTAL: 3.625}),
    ("quantity", " +4 ", {}),
    ("quantity", "1e2", {"quantity": None, TOTAL: 128.0}),
    ("quantity", "38d", {"quantity": None, TOTAL: 50.5}),
    ("quantity", "2147483648", {"quantity": None, TOTAL: 2684354563.0}),
    ("quantity", "3 pcs", {"quantity": None, TOTAL: None}),
    ("unitprice", "25e-1f", {}),
    ("unitprice", "2,50", {"unity_price": None, TOTAL: None}),
    ("unitprice", "NaN", {"unity_price": math.nan, TOTAL: math.nan}),
    ("discount", "0", {"percentage_discount": 0.0, TOTAL: 3.0}),
    ("discount", "1.00000001", {"percentage_discount": 1.0, TOTAL: 13.0000001}),
    ("shippingcost", "", {"shipping_cost": None, TOTAL: None}),
    ("invoicedate", "2024", {"date_of_invoice": utc_datetime("2024-01-01")}),
    ("invoicedate", "2024-3", {"date_of_invoice": utc_datetime("2024-03-01")}),
    ("invoicedate", " 2024-03-09T14:05:00Z ", {}),
    ("invoicedate", "2024-03-09 09:05:00-05:00", {}),
    ("invoicedate", "2024-02-30", {"date_of_invoice": None}),
    ("invoicedate", "3/9/2024 14:05", {"date_of_invoice": None}),
    ("invoicedate", "10:30", {"date_of_invoice": utc_datetime("2026-01-01 10:30")}),
    (
        "invoicedate",
        "T10:30:00+02:00",
        {"date_of_invoice": utc_datetime("2026-01-01 08:30")},
    ),
    ("invoicedate", "2024-03-09 14:05+02:00", {"date_of_invoice": None}),
    ("quantity", ".", {"quantity": 0, TOTAL: None}),
    ("returnstatus", "Returned", {"is_returned": True}),
    ("returnstatus", "returned", {"is_returned": None}),
    ("orderpriority", "High", {"order_priority": 3}),
    ("orderpriority", "High ", {"order_priority": -1}),
    ("orderpriority", None, {"order_priority": -1}),
    ("category", "", {"category": None}),
    ("category", " ", {"category": " "}),
]


@pytest.mark.parametrize("session", ["spark", "foreign_session"])
def test_casts_raw_values_leniently(spark, request, session):
    request.getfixturevalue(session)
    raw_rows = [
        raw_row(f"{name}={text}", **{name: text}) for name, text, _ in TYPE_CAST_CASES
    ]
    expected = [
        make_invoice(f"{name}={text}", **overrides)
        for name, text, overrides in TYPE_CAST_CASES
    ]
    parsed_df = parse_invoices(
        create_df(spark, raw_rows, RAW_SCHEMA), run_time=RUN_TIME
    )
    assert_rows_equal(parsed_df, create_df(spark, expected))


def test_reads_export_by_header_name_and_overwrites_output(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    output_path = str(tmp_path / "layer")
    export_path.write_text(csv_text([raw_row("old")]))
    preprocess(spark, str(export_path), output_path)
    reordered_header = ["Coupon", *(name.upper() for name in reversed(RAW_COLUMNS))]
    export_path.write_text(csv_text([raw_row("1"), raw_row("2")], reordered_header))
    preprocess(spark, str(export_path), output_path)
    output_df = spark.read.parquet(output_path)
    assert output_df.schema == INVOICE_SCHEMA
    assert_rows_equal(
        output_df, create_df(spark, [make_invoice("1"), make_invoice("2")])
    )


def test_repairs_unambiguous_malformed_values(spark, tmp_path):
    malformed_values = {
        "quantity": "4 Pcs",
        "invoicedate": "3/9/2024 14:05",
        "unitprice": "$2.50",
        "discount": "50%",
        "shippingcost": '"3,00"',
        "returnstatus": " not returned",
        "orderpriority": "LOW ",
    }
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        csv_text(
            [raw_row("1", **malformed_values), raw_row("2", shippingcost='"3,000"')]
        )
    )
    parsed_df = preprocess(spark, str(export_path), str(tmp_path / "layer"), mend=True)
    ambiguous_invoice = make_invoice("2", shipping_cost=None, total_cost_invoice=None)
    assert_rows_equal(
        parsed_df, create_df(spark, [make_invoice("1"), ambiguous_invoice])
    )


def test_pads_short_lines_and_truncates_long_lines(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(csv_text([raw_row("long")]).rstrip() + ",surplus\nshort,B\n")
    parsed_df = preprocess(spark, str(export_path), str(tmp_path / "layer"))
    assert_rows_equal(
        parsed_df.select(KEY, "product_sku", TOTAL),
        [("long", "A", 8.0), ("short", "B", None)],
    )


def test_missing_column_raises_schema_error_with_column_name(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        csv_text([raw_row()], [name for name in RAW_COLUMNS if name != "discount"])
    )
    with pytest.raises(SchemaError, match="discount is missing"):
        preprocess(spark, str(export_path), str(tmp_path / "layer"))
    assert not (tmp_path / "layer").exists()


def test_rejects_export_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(csv_text([raw_row("1")]))
    (tmp_path / "in/b.csv").write_text(csv_text([raw_row("2")], reversed(RAW_COLUMNS)))
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="header does not conform"
    ):
        preprocess(spark, str(tmp_path / "in"), str(tmp_path / "layer"))


def test_rejects_output_path_overlapping_input(spark, tmp_path):
    (tmp_path / "export.csv").write_text(csv_text([raw_row()]))
    with pytest.raises(ValueError, match="overlaps"):
        preprocess(spark, str(tmp_path / "export.csv"), str(tmp_path))
    assert (tmp_path / "export.csv").exists()


@pytest.fixture
def drop(tmp_path) -> str:
    """Create a landing folder with two valid files whose headers differ and two invalid files."""
    files = {
        "a.csv": "\n" + csv_text([raw_row("1")]),
        "later/b.csv": csv_text([raw_row("2")], reversed(RAW_COLUMNS)).replace(
            "\n", "\r\n"
        ),
        "lacking.csv": csv_text([raw_row("3")], RAW_COLUMNS[:-1]),
        "repeating.csv": csv_text([raw_row("4")], [*RAW_COLUMNS, "Country"]),
    }
    for name, text in files.items():
        path = tmp_path / "drop" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "drop")


def test_reads_each_landing_file_by_its_own_header(spark, drop, tmp_path):
    report_path = str(tmp_path / "refused")
    parsed_df = preprocess_drop(spark, drop, str(tmp_path / "layer"), report_path)
    assert_rows_equal(
        parsed_df, create_df(spark, [make_invoice("1"), make_invoice("2")])
    )
    rejected_df = spark.read.parquet(report_path).selectExpr(
        "substring_index(file_id, '/', -1)", "missing_columns", "repeated_columns"
    )
    assert_rows_equal(
        rejected_df,
        [("lacking.csv", "orderpriority", ""), ("repeating.csv", "", "country")],
    )


def test_parses_large_file_in_place_across_partitions(spark, tmp_path):
    lines = csv_text(raw_row(str(number)) for number in range(999)).splitlines()
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/a.csv").write_text("\n".join([" ", *lines, lines[0], lines[0]]))
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    raw_df = read_landing_folder(
        small_partition_session, str(tmp_path / "drop"), str(tmp_path / "refused")
    )
    assert_rows_equal(
        raw_df.select("invoiceno"),
        zip([*map(str, range(999)), "invoiceno", "invoiceno"]),
    )
    assert any(path.endswith("a.csv") for path in raw_df.inputFiles())
    assert raw_df.rdd.getNumPartitions() > 8


def test_parses_quoted_fields_in_landing_files(spark, tmp_path):
    raw_to_parsed = {
        '"a,b"': "a,b",
        r'"a\"b\\"': 'a"b\\',
        '"a""b"': '"a""b"',
        'a"b': 'a"b',
        '""': None,
        " a ": " a ",
        '"' + "long, " * 50_000 + '"': "long, " * 50_000,
    }
    (tmp_path / "drop").mkdir()
    rows = [raw_row(description=raw_value) for raw_value in raw_to_parsed]
    (tmp_path / "drop/a.csv").write_text(csv_text(rows))
    raw_df = read_landing_folder(
        spark, str(tmp_path / "drop"), str(tmp_path / "refused")
    )
    assert_rows_equal(
        raw_df.select("description", "category"),
        [(value, "Home") for value in raw_to_parsed.values()],
    )


def test_reports_malformed_line_numbers_across_partitions(spark, tmp_path):
    lines = csv_text(raw_row(str(number)) for number in range(999)).splitlines()
    lines[9], lines[500], lines[700], lines[999] = (
        "1,2",
        lines[0],
        '1,"open',
        lines[1] + ",x",
    )
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/a.csv").write_text("\n".join(lines))
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    malformed_df = inspect_drop(
        small_partition_session,
        str(tmp_path / "drop"),
        str(tmp_path / "sets"),
        RUN_TIME,
    )
    assert_rows_equal(
        malformed_df.select("line_no", "problem", "field_count"),
        [
            (10, "too_few_fields", 2),
            (501, "repeated_header", 17),
            (701, "open_quote", 2),
            (1000, "too_many_fields", 18),
        ],
    )
