"""Tests for gold tables, warehouse publishing and resuming interrupted pipeline runs."""

import json
import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from invoicemill.operators.gold import GOLD_TABLES
from invoicemill.plans import validate as validate_module
from invoicemill.plans.aggregate import aggregate
from invoicemill.plans.full_run import Lake, TooManyRejectedError, resume, run_all
from invoicemill.plans.publish import (
    INVOICES_TABLE,
    compute_control_totals,
    load_tables,
    publish,
)
from invoicemill.plans.queries import create_sandbox_warehouse
from invoicemill.plans.star_schema import DIMENSIONS, build_star
from invoicemill.plans.verify import WarehouseMismatchError, verify_published
from invoicemill.schemas import INVOICE_COLUMNS, KEY, TOTAL, SchemaError
from invoicemill.sources.layers import IncompleteLayerError
from invoicemill.sources.quarantine import Quarantine
from invoicemill.sources.warehouse import ConnectorWarehouse
from tests.building import (
    RUN_TIME,
    utc_datetime,
    csv_text,
    create_df,
    make_invoice,
    raw_row,
    write_parquet,
)
from tests.comparing import assert_rows_equal

INVOICES = [
    make_invoice("1"),
    make_invoice("2", quantity=None, is_returned=True, total_cost_invoice=None),
    make_invoice(
        "3", product_sku="B", date_of_invoice=utc_datetime("2024-03-31 23:59:59")
    ),
    make_invoice(
        "4",
        product_sku=None,
        category=None,
        fkid_customer=None,
        date_of_invoice=None,
        is_returned=None,
        total_cost_invoice=math.nan,
    ),
]
EXPECTED_GOLD_TABLES = {
    "total_sales_by_category": [("Home", 16.0, 8), (None, math.nan, 4)],
    "avg_order_by_customer": [("7", 8.0, 3, 16.0), (None, math.nan, 1, math.nan)],
    "sales_by_month": [(2024, 3, 16.0, 8.0), (None, None, math.nan, math.nan)],
    "sales_by_product": [("A", 4, 8.0), ("B", 4, 8.0), (None, 4, math.nan)],
    "returns_by_product": [("A", 1, 2, 0.5), ("B", 0, 1, 0.0), (None, 0, 1, 0.0)],
}


@pytest.fixture
def warehouse(spark):
    return create_sandbox_warehouse(spark)


@pytest.fixture
def layers(spark, tmp_path) -> tuple[str, str]:
    processed_path = write_parquet(tmp_path / "processed.parquet", INVOICES)
    gold_path = str(tmp_path / "gold")
    aggregate(spark, processed_path, gold_path)
    return processed_path, gold_path


def test_aggregate_overwrites_gold_tables(spark, tmp_path, foreign_session):
    gold_path = str(tmp_path / "gold")
    aggregate(
        spark,
        write_parquet(tmp_path / "old.parquet", [make_invoice(category="Old")]),
        gold_path,
    )
    aggregate(
        spark, write_parquet(tmp_path / "new.parquet", INVOICES), gold_path, cache=True
    )
    for table in GOLD_TABLES:
        gold_df = spark.read.parquet(f"{gold_path}/{table.name}")
        assert gold_df.schema == table.schema
        assert_rows_equal(gold_df, EXPECTED_GOLD_TABLES[table.name])


def test_publish_is_idempotent(spark, layers, warehouse):
    publish(spark, *layers, warehouse)
    publish(spark, *layers, warehouse)
    assert_rows_equal(warehouse.read(*INVOICES_TABLE), create_df(spark, INVOICES))
    for name, expected_rows in EXPECTED_GOLD_TABLES.items():
        assert_rows_equal(warehouse.read("insights", name), expected_rows)


def test_reload_preserves_table_properties_and_column_order(spark, warehouse):
    stale_df = create_df(spark, [make_invoice("1", country="Stale"), make_invoice("9")])
    load_tables(
        spark, {INVOICES_TABLE: stale_df.select(*reversed(INVOICE_COLUMNS))}, warehouse
    )
    table_name = warehouse.table_name(*INVOICES_TABLE)
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES ('steward' = 'finance')")
    load_tables(spark, {INVOICES_TABLE: create_df(spark, INVOICES)}, warehouse)
    reloaded_df = warehouse.read(*INVOICES_TABLE)
    assert reloaded_df.columns == list(reversed(INVOICE_COLUMNS))
    assert ("steward", "finance") in spark.sql(
        f"SHOW TBLPROPERTIES {table_name}"
    ).collect()
    assert_rows_equal(reloaded_df.select(*INVOICE_COLUMNS), create_df(spark, INVOICES))


def test_tables_missing_from_catalog_are_recovered_from_storage(
    spark, layers, warehouse
):
    stale_df = create_df(spark, [make_invoice("9")]).select(*reversed(INVOICE_COLUMNS))
    load_tables(spark, {INVOICES_TABLE: stale_df}, warehouse)
    writer, reader = (
        replace(create_sandbox_warehouse(spark), location=warehouse.location)
        for _ in range(2)
    )
    publish(spark, *layers, writer)
    verify_published(spark, *layers, reader)
    assert reader.read(*INVOICES_TABLE).columns == stale_df.columns


def test_missing_source_column_leaves_all_tables_unchanged(spark, warehouse):
    old_df = create_df(spark, [make_invoice("old")])
    new_df = create_df(spark, [make_invoice("new")])
    load_tables(spark, {("sales", "a"): old_df, ("sales", "b"): old_df}, warehouse)
    with pytest.raises(SchemaError, match="country"):
        load_tables(
            spark,
            {("sales", "a"): new_df, ("sales", "b"): new_df.drop("country")},
            warehouse,
        )
    for table in "ab":
        assert_rows_equal(warehouse.read("sales", table), old_df)


@pytest.mark.parametrize(
    "narrow", ["quantity tinyint", "country int", "country varchar(3)"]
)
def test_narrower_target_type_leaves_all_tables_unchanged(spark, warehouse, narrow):
    old_df = create_df(spark, [make_invoice("old")])
    new_df = create_df(spark, [make_invoice("new", quantity=1_000)])
    load_tables(spark, {("sales", "a"): old_df}, warehouse)
    spark.sql(
        f"CREATE TABLE {warehouse.table_name('sales', 'b')} ({narrow}) USING parquet"
    )
    spark.sql(f"INSERT INTO {warehouse.table_name('sales', 'b')} VALUES (1)")
    with pytest.raises(SchemaError, match=narrow.split()[0]):
        load_tables(spark, {("sales", "a"): new_df, ("sales", "b"): new_df}, warehouse)
    assert_rows_equal(warehouse.read("sales", "a"), old_df)
    assert warehouse.read("sales", "b").count() == 1


def test_publish_aborts_when_success_marker_is_missing(spark, layers, warehouse):
    Path(layers[1], "sales_by_month", "_SUCCESS").unlink()
    with pytest.raises(IncompleteLayerError):
        publish(spark, *layers, warehouse)
    assert not spark.catalog.tableExists(warehouse.table_name(*INVOICES_TABLE))


def test_publish_aborts_when_layer_is_incomplete(spark, layers, warehouse):
    Path(layers[1], "sales_by_month", "_temporary").mkdir()
    with pytest.raises(IncompleteLayerError):
        publish(spark, *layers, warehouse)
    assert not spark.catalog.tableExists(warehouse.table_name(*INVOICES_TABLE))


def test_publish_ignores_uncommitted_straggler_task_output(spark, layers, warehouse):
    write_parquet(
        Path(
            layers[1], "sales_by_month/_temporary/0/_temporary/attempt_1/part.parquet"
        ),
        [{}],
    )
    publish(spark, *layers, warehouse)
    assert_rows_equal(
        warehouse.read("insights", "sales_by_month"),
        EXPECTED_GOLD_TABLES["sales_by_month"],
    )


@pytest.mark.parametrize(
    "edited",
    [
        INVOICES[1:],
        [*INVOICES, INVOICES[0], INVOICES[0]],
        [*INVOICES[1:], make_invoice("1", country="xland")],
        [
            *INVOICES[:3],
            INVOICES[3] | {"product_sku": "mug", "product_description": None},
        ],
    ],
    ids=["lost row", "copies", "other case", "shifted null"],
)
def test_modified_table_fails_verification(spark, layers, warehouse, edited):
    publish(spark, *layers, warehouse)
    load_tables(spark, {INVOICES_TABLE: create_df(spark, edited)}, warehouse)
    with pytest.raises(WarehouseMismatchError, match=": sales.invoices$"):
        verify_published(spark, *layers, warehouse)


def test_table_with_wider_types_passes_verification(spark, layers, warehouse):
    widened_df = create_df(spark, []).withColumn(
        "unity_price", col("unity_price").cast("double")
    )
    load_tables(spark, {INVOICES_TABLE: widened_df}, warehouse)
    publish(spark, *layers, warehouse)
    verify_published(spark, *layers, warehouse)


def test_star_schema_round_trips_invoices_with_stable_keys(
    spark, as_if_large, tmp_path
):
    star_path = str(tmp_path / "star")
    initial_facts = build_star(
        spark, write_parquet(tmp_path / "first.parquet", INVOICES[:1]), star_path
    ).collect()
    facts_df = build_star(
        spark, write_parquet(tmp_path / "second.parquet", INVOICES), star_path
    )
    assert facts_df.filter(f"{KEY} = '1'").collect() == initial_facts
    for dimension in DIMENSIONS:
        facts_df = facts_df.join(
            spark.read.parquet(f"{star_path}/{dimension.name}"), dimension.key
        )
    assert_rows_equal(facts_df.select(*INVOICE_COLUMNS), create_df(spark, INVOICES))


def _file_connector() -> type[DataSource]:
    """Return a fake data source class that stores each table as a JSON file."""

    class JsonTable(DataSourceReader, DataSourceWriter):
        def __init__(self, options, schema):
            self.schema = schema
            self.path = Path(options["folder"], options["dbtable"])

        def read(self, partition):
            return map(tuple, json.loads(self.path.read_text())["rows"])

        def write(self, rows):
            self.path.write_text(
                json.dumps({"schema": self.schema.jsonValue(), "rows": [*rows]})
            )
            return WriterCommitMessage()

    class Files(DataSource):
        def schema(self):
            payload = json.loads(JsonTable(self.options, None).path.read_text())
            return StructType.fromJson(payload["schema"])

        def reader(self, schema):
            return JsonTable(self.options, schema)

        def writer(self, schema, overwrite):
            assert overwrite
            return JsonTable(self.options, schema)

    return Files


def test_connector_receives_options_and_columns_in_target_order(spark, tmp_path):
    spark.dataSource.register(_file_connector())
    warehouse = ConnectorWarehouse(
        spark, {"folder": str(tmp_path)}, "Files", prefix="shop."
    )
    df = create_df(spark, [make_invoice("1")]).coalesce(1)
    with pytest.raises(PySparkException):
        load_tables(spark, {INVOICES_TABLE: df}, warehouse)
    assert not (tmp_path / "shop.sales.invoices").exists()
    load_tables(
        spark, {INVOICES_TABLE: df.select(TOTAL, KEY)}, replace(warehouse, create=True)
    )
    load_tables(spark, {INVOICES_TABLE: df}, warehouse)
    with pytest.raises(SchemaError, match=TOTAL):
        load_tables(spark, {INVOICES_TABLE: df.select(KEY)}, warehouse)
    assert (tmp_path / "shop.sales.invoices").exists()
    assert_rows_equal(warehouse.read(*INVOICES_TABLE), [(8.0, "1")])


def test_interrupted_run_resumes_without_rereading_export(
    spark, tmp_path, warehouse, monkeypatch
):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        csv_text([raw_row("1"), raw_row("2"), raw_row("3", discount="7")])
    )
    lake = Lake.under(str(tmp_path / "lake"))

    def fail_after_partial_write(df, path, num_files):
        df.limit(1).write.parquet(path)
        Path(path, "_temporary").mkdir()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(validate_module, "write_layer", fail_after_partial_write)
        run_all(spark, str(export_path), lake, warehouse, RUN_TIME)
    with pytest.raises(IncompleteLayerError):
        aggregate(spark, lake.processed, lake.gold)

    export_path.write_text("no longer an export")
    resume(spark, lake, warehouse)
    totals_df = compute_control_totals(warehouse).filter(
        "table_name != 'returns_by_product'"
    )
    assert_rows_equal(totals_df.select("control_total"), [(16.0,)] * 5)
    quarantined_df = Quarantine(spark, lake.quarantine).read_invoices()
    violations_df = quarantined_df.select("data_date", "rule_name", KEY)
    assert_rows_equal(violations_df, [("26-01-01", "wrong_discount", "3")])


def test_exceeding_rejection_threshold_requires_approval(spark, tmp_path, warehouse):
    export_path = tmp_path / "export.csv"
    export_path.write_text(csv_text([raw_row("1"), raw_row("2"), raw_row("2")]))
    lake = Lake.under(str(tmp_path / "lake"))
    with pytest.raises(TooManyRejectedError, match="2 of 3"):
        run_all(
            spark, str(export_path), lake, warehouse, RUN_TIME, max_rejected_share=0.5
        )
    with pytest.raises(TooManyRejectedError):
        resume(spark, lake, warehouse)
    assert not Path(lake.gold).exists()
    resume(spark, lake, warehouse, accept_rejections=True)
    assert_rows_equal(warehouse.read(*INVOICES_TABLE).select(KEY), [("1",)])


def test_resume_fails_on_empty_lake(spark, tmp_path, warehouse):
    with pytest.raises(FileNotFoundError):
        resume(spark, Lake.under(str(tmp_path)), warehouse)
