"""End-to-end CLI tests, from argument parsing to stored output."""

import inspect
import uuid

import pytest

from invoicemill import cli
from invoicemill.catalog import discover_queries
from invoicemill.schemas import KEY
from invoicemill.sources.warehouse import ConnectorWarehouse, Warehouse
from tests.building import csv_text, make_invoice, raw_row, write_parquet
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""

    def run(command: str) -> None:
        arguments = command.replace("@", f"{tmp_path}/").split()
        cli.execute(spark, cli.build_parser().parse_args(arguments))

    (tmp_path / "in").mkdir()
    rows = [
        raw_row("1"),
        raw_row("2", invoicedate="2024-04-01"),
        raw_row("3", quantity="-1"),
    ]
    (tmp_path / "in/export.csv").write_text(csv_text(rows))
    return run


def test_runs_pipeline_jobs_individually(spark, run, tmp_path):
    prefix = f"test_{uuid.uuid4().hex}_"
    run("preprocess @in @typed --num-files 2")
    run("validate @typed @valid @sets --run-time 2024-03-31T12:00 --cache")
    run("aggregate @valid @gold")
    run(f"publish @valid @gold --prefix {prefix} --location @warehouse")
    assert (tmp_path / "sets/data_date=24-03-31/rule_name=unvalid_dates").is_dir()
    assert_rows_equal(spark.table(f"{prefix}sales.invoices").select(KEY), [("1",)])
    assert_rows_equal(
        spark.table(f"{prefix}insights.sales_by_month"), [(2024, 3, 8.0, 8.0)]
    )


def test_runs_full_pipeline_then_backfill(spark, run, tmp_path):
    run(f"run @in @lake --prefix test_{uuid.uuid4().hex}_ --location @warehouse")
    run("store-by-month @lake/silver/processed @monthly")
    write_parquet(tmp_path / "delivery.parquet", [make_invoice("9")])
    run("backfill @delivery.parquet @monthly 2024-02 2024-03")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "monthly")).select(KEY), [("9",), ("2",)]
    )


def test_csv_stream_processes_available_files_and_stops(spark, run, tmp_path):
    run("stream-lake @in @lake @state --csv")
    sales_df = spark.read.parquet(str(tmp_path / "lake/gold/total_sales_by_category"))
    assert_rows_equal(sales_df, [("Home", 16.0, 8, 2)])


def test_query_accepts_and_validates_table_paths(spark, run, tmp_path):
    write_parquet(
        tmp_path / "mine.parquet", [make_invoice("1"), make_invoice("2", quantity=-1)]
    )
    query = "query invalid_invoice_keys --table preprocessed_invoices=@mine.parquet"
    run(f"{query} --output @keys")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "keys")), [("2",)])
    with pytest.raises(ValueError, match="overlaps"):
        run(f"{query} --output @")
    with pytest.raises(ValueError, match="no path for the table bronze_invoices"):
        run("query bronze_column_profile")


def test_secrets_are_read_from_environment_and_hidden_from_repr(run, monkeypatch):
    captured_warehouses = []

    def fake_publish(warehouse: Warehouse):
        """Capture the target warehouse."""
        captured_warehouses.append(warehouse)

    monkeypatch.setitem(cli.JOBS, "publish", fake_publish)
    # The URL and password are dummy test values.
    monkeypatch.setenv("SHOP_PASSWORD", "made-up")
    run(
        "publish --connector jdbc --option url=jdbc:x:a=b --secret password=SHOP_PASSWORD"
    )
    [warehouse] = captured_warehouses
    assert isinstance(warehouse, ConnectorWarehouse) and "made-up" not in repr(
        warehouse
    )
    assert warehouse.options == {"url": "jdbc:x:a=b", "password": "made-up"}


def test_lists_every_query_with_docstring_summary(capsys):
    cli.main(["queries"])
    output = capsys.readouterr().out
    for name, query in discover_queries().items():
        assert f"{name}: {inspect.getdoc(query).splitlines()[0]}" in output
