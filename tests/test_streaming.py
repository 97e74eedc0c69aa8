"""Tests that streaming queries match batch results regardless of arrival order or restarts."""

import shutil
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from invoicemill.definitions import load_definition
from invoicemill.maintenance.corrected_table import CorrectedTable
from invoicemill.operators.corrections import get_rejected_entries
from invoicemill.operators.rules import RULE_NAMES
from invoicemill.schemas import BRONZE_SCHEMA, CORRECTION_SCHEMA, INVOICE_SCHEMA, KEY
from invoicemill.sources.datasets import (
    BRONZE,
    CORRECTIONS,
    PREPROCESSED,
    PROCESSED,
    TABLE_SCHEMAS,
    read_table,
    table_path,
)
from invoicemill.sources.quarantine import Quarantine
from invoicemill.streaming import intake, live_lake, totals
from invoicemill.streaming.corrections import start_correcting
from invoicemill.streaming.live_lake import LiveLake, start_live_lake
from invoicemill.streaming.prices import start_price_alerts
from invoicemill.streaming.runtime import (
    ROCKSDB_STATE_CONF,
    read_parquet_stream,
    read_export_stream,
)
from tests.building import (
    RUN_TIME,
    csv_text,
    create_df,
    make_invoice,
    raw_row,
    write_parquet,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

RUN_TIME_KWARGS = {"run_time": RUN_TIME}


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, awkward_dataset, tmp_path):
    """Return a function that streams a table one file at a time.

    The query restarts between files and replays its last micro-batch.
    """

    def stream_with_restarts(table: str, start_query) -> None:
        landing_dir = tmp_path / "landing"
        checkpoint_dir = tmp_path / "state"
        landing_dir.mkdir()
        for path in sorted(
            Path(table_path(awkward_dataset, table)).iterdir(), reverse=True
        ):
            shutil.copy(path, landing_dir)
            stream_df = read_parquet_stream(
                spark, str(landing_dir), TABLE_SCHEMAS[table]
            )
            start_query(stream_df, state=str(checkpoint_dir)).awaitTermination()
            remove_last_commit(checkpoint_dir)

    return stream_with_restarts


@pytest.mark.parametrize(
    "name, table, start",
    [
        (
            "stream_preprocess_invoices",
            BRONZE,
            partial(intake.start_preprocessing, **RUN_TIME_KWARGS),
        ),
        ("stream_drop_resent_rows", BRONZE, intake.start_dropping_resent_rows),
        ("stream_quality_alerts", BRONZE, totals.start_quality_alerts),
        ("stream_sales_by_month", PROCESSED, totals.start_monthly_sales),
    ],
)
def test_output_table_survives_restarts(
    spark, feed, awkward_dataset, tmp_path, name, table, start
):
    output_path = str(tmp_path / "output")
    feed(table, lambda df, state: start(df, output_path, state))
    assert_matches_sql(
        spark.read.parquet(output_path), load_definition(name), awkward_dataset
    )
    assert all(
        spark.conf.get(conf_key, None) is None for conf_key in ROCKSDB_STATE_CONF
    )


def test_quarantine_survives_restarts(spark, feed, awkward_dataset, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    feed(
        PREPROCESSED,
        lambda df, state: intake.start_quarantining(
            df, quarantine_path, state, RUN_TIME
        ),
    )
    quarantined_df = Quarantine(spark, quarantine_path).read_columns(INVOICE_SCHEMA)
    run_date_df = quarantined_df.filter("data_date = '26-01-01'").drop("data_date")
    assert_matches_sql(
        run_date_df, load_definition("stream_quarantine_rows"), awkward_dataset
    )


def test_price_alerts_survive_restarts(spark, feed, awkward_dataset, tmp_path):
    processed_path = table_path(awkward_dataset, PROCESSED)
    alerts_path = str(tmp_path / "alerts")
    feed(
        PREPROCESSED,
        lambda df, state: start_price_alerts(df, processed_path, alerts_path, state),
    )
    alerts_df = spark.read.parquet(alerts_path).drop("batch")
    assert_matches_sql(
        alerts_df, load_definition("stream_price_alerts"), awkward_dataset
    )


def test_corrections_handle_restarts_and_out_of_order_input(
    spark, feed, awkward_dataset, tmp_path
):
    processed_path = table_path(awkward_dataset, PROCESSED)
    corrected_path = str(tmp_path / "corrected")
    quarantine_path = str(tmp_path / "quarantine")
    feed(
        CORRECTIONS,
        lambda df, state: start_correcting(
            df, processed_path, corrected_path, quarantine_path, state, RUN_TIME
        ),
    )
    corrected_df = CorrectedTable(spark, processed_path, corrected_path).read()
    assert_matches_sql(
        corrected_df, load_definition("stream_upsert_corrections"), awkward_dataset
    )
    rejected_df = get_rejected_entries(
        read_table(spark, awkward_dataset, CORRECTIONS), RUN_TIME
    )
    assert not rejected_df.isEmpty()
    assert_rows_equal(
        Quarantine(spark, quarantine_path)
        .read_columns(CORRECTION_SCHEMA)
        .drop("data_date"),
        rejected_df,
    )


def test_live_lake_survives_restarts(spark, feed, awkward_dataset, tmp_path):
    lake = LiveLake.under(str(tmp_path / "lake"))
    feed(BRONZE, lambda df, state: start_live_lake(df, lake, state, RUN_TIME))
    sales_df = spark.read.parquet(lake.category_sales)
    assert_matches_sql(
        sales_df, load_definition("stream_bronze_to_gold"), awkward_dataset
    )

    typed_sql = (
        f"SELECT * EXCLUDE (received_at) FROM ({load_definition('typed_invoices')})"
    )
    preprocessed_cte = f"WITH preprocessed_invoices AS ({typed_sql}) "
    processed_df = spark.read.parquet(lake.processed).drop(*live_lake.PARTITION_COLUMNS)
    assert_matches_sql(
        processed_df,
        preprocessed_cte + load_definition("validate_invoices"),
        awkward_dataset,
    )
    quarantined_df = Quarantine(spark, lake.quarantine).read_invoices()
    assert_matches_sql(
        quarantined_df,
        preprocessed_cte + load_definition("quarantine_sets"),
        awkward_dataset,
    )
    assert {row.rule_name for row in quarantined_df.collect()} == set(RULE_NAMES)


def test_duplicate_invoice_is_retracted_after_batch_retry(spark, tmp_path, monkeypatch):
    lake = LiveLake.under(str(tmp_path / "lake"))

    def process_available_files():
        bronze_df = read_parquet_stream(spark, str(tmp_path / "landing"), BRONZE_SCHEMA)
        start_live_lake(
            bronze_df, lake, str(tmp_path / "state"), RUN_TIME
        ).awaitTermination()

    def fail(*_):
        raise InterruptedError

    first_batch = [raw_row("1"), raw_row("2", category="Toys", unitprice="NaN")]
    write_parquet(tmp_path / "landing/a.parquet", first_batch, BRONZE_SCHEMA)
    process_available_files()
    write_parquet(
        tmp_path / "landing/b.parquet", [raw_row("2"), raw_row("3")], BRONZE_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live_lake, "_sum_sales", fail)
        process_available_files()
    process_available_files()
    assert_rows_equal(spark.read.parquet(lake.processed).select(KEY), [("1",), ("3",)])
    assert_rows_equal(spark.read.parquet(lake.category_sales), [("Home", 16.0, 8, 2)])


def test_batch_reads_only_files_with_retracted_invoices(
    spark, tmp_path, own_shared_folder
):
    lake = LiveLake.under(str(tmp_path / "lake"))

    def ingest_batch(*keys: str) -> set[Path]:
        write_parquet(
            tmp_path / f"landing/{keys[0]}.parquet", map(raw_row, keys), BRONZE_SCHEMA
        )
        bronze_df = read_parquet_stream(spark, str(tmp_path / "landing"), BRONZE_SCHEMA)
        start_live_lake(
            bronze_df, lake, str(tmp_path / "state"), RUN_TIME
        ).awaitTermination()
        return set((tmp_path / "lake/silver").rglob("*.parquet"))

    first_batch_files = ingest_batch("1", "2")
    # Corrupt the second batch's files so that any attempt to read them fails.
    for path in ingest_batch("3", "4") - first_batch_files:
        path.write_bytes(b"unreadable")
    ingest_batch("5", "1")
    assert_rows_equal(spark.read.parquet(lake.category_sales), [("Home", 32.0, 16, 4)])
    assert not any(own_shared_folder.rglob("*.parquet"))


def test_csv_stream_sets_received_at_from_file_modification_time(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    export_path = tmp_path / "landing/a.csv"
    export_path.write_text(csv_text([raw_row("1")]))
    output_path = str(tmp_path / "layer")
    bronze_df = read_export_stream(spark, str(export_path.parent))
    intake.start_preprocessing(
        bronze_df, output_path, str(tmp_path / "state")
    ).awaitTermination()
    typed_df = spark.read.parquet(output_path)
    assert_rows_equal(
        typed_df.drop("received_at"), create_df(spark, [make_invoice("1")])
    )
    received_at = typed_df.toArrow()["received_at"][0].as_py()
    assert (
        abs(
            received_at - datetime.fromtimestamp(export_path.stat().st_mtime, UTC)
        ).total_seconds()
        < 1
    )
