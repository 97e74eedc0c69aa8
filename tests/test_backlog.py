"""Test that loading a backlog matches loading deliveries sequentially, however runs are batched."""

import pytest
from pyspark.sql.functions import col

from invoicemill.maintenance import backlog
from invoicemill.maintenance.deliveries import store_by_key, store_by_month
from invoicemill.schemas import BRONZE_SCHEMA, KEY, STRING, TIMESTAMP, build_schema
from invoicemill.sources.layers import IncompleteLayerError, read_layer
from invoicemill.sources.quarantine import Quarantine
from tests.building import RUN_TIME, utc_datetime, make_invoice, raw_row, write_parquet
from tests.comparing import assert_rows_equal

NINE = utc_datetime("2025-05-01 09:00")
TEN = utc_datetime("2025-05-01 10:00")
ROWS = [
    raw_row("1", received_at=NINE),
    raw_row("2", received_at=NINE),
    raw_row("2", received_at=NINE),
    raw_row("3", received_at=NINE, quantity="-1"),
    raw_row("1", received_at=TEN, quantity="8"),
    raw_row("2", received_at=TEN, quantity="8"),
    raw_row(None, received_at=TEN),
    raw_row("2", received_at=None),
    raw_row("3", received_at=None, shippingcost="NaN"),
]
EXPECTED_LEDGER = [
    (NINE, 4, 3, 0, 1, 8.0, 1),
    (TEN, 3, 1, 1, 1, 13.0, 2),
    (None, 2, 0, 1, 1, 0.0, 3),
]
EXPECTED_QUARANTINE = [
    ("duplicates_invoice", "2", NINE),
    ("duplicates_invoice", "2", NINE),
    ("negative_values", "3", NINE),
    ("already_stored", "1", TEN),
    ("null_invoice", None, TEN),
    ("already_stored", "2", None),
]


@pytest.fixture
def catch_up(spark, tmp_path):
    def run(rows, run_time=RUN_TIME):
        source_path = write_parquet(
            tmp_path / f"raw-{len(rows)}.parquet", rows, BRONZE_SCHEMA
        )
        target_paths = (
            str(tmp_path / name) for name in ("processed", "quarantine", "ledger")
        )
        return backlog.catch_up(spark, source_path, *target_paths, run_time)

    return run


def assert_stored_exactly_once(spark, base_dir) -> None:
    processed_df = read_layer(spark, str(base_dir / "processed"))
    assert_rows_equal(
        processed_df.select(KEY, "quantity"), [("1", 4), ("2", 8), ("3", 4)]
    )
    schema = build_schema(pkid_invoice=STRING, received_at=TIMESTAMP)
    quarantined_df = Quarantine(spark, str(base_dir / "quarantine")).read_columns(
        schema
    )
    assert_rows_equal(quarantined_df.drop("data_date"), EXPECTED_QUARANTINE)


def inject_failure(monkeypatch, step: str, after_it: bool) -> None:
    original_step = getattr(backlog, step)

    def fail_once(*args):
        monkeypatch.setattr(backlog, step, original_step)
        if after_it:
            original_step(*args)
        raise InterruptedError

    monkeypatch.setattr(backlog, step, fail_once)


@pytest.mark.parametrize("runs", [[ROWS], [ROWS[:4], ROWS[4:7], ROWS, ROWS]])
def test_keeps_first_valid_record_in_single_or_incremental_runs(
    spark, tmp_path, catch_up, runs
):
    for rows in runs:
        ledger_df = catch_up(rows)
    assert_rows_equal(ledger_df, EXPECTED_LEDGER)
    assert_stored_exactly_once(spark, tmp_path)


@pytest.mark.parametrize(
    ("step", "after_it"),
    [("write_layer", True), ("add_invoices", False), ("add_invoices", True)],
)
def test_resumes_interrupted_run_next_day(
    spark, tmp_path, catch_up, monkeypatch, step, after_it
):
    inject_failure(monkeypatch, step, after_it)
    with pytest.raises(InterruptedError):
        catch_up(ROWS[:7])
    assert_rows_equal(catch_up(ROWS, utc_datetime("2026-01-02")), EXPECTED_LEDGER)
    assert_stored_exactly_once(spark, tmp_path)


def test_raises_when_source_rows_of_interrupted_load_are_missing(catch_up, monkeypatch):
    inject_failure(monkeypatch, "add_invoices", after_it=False)
    with pytest.raises(InterruptedError):
        catch_up(ROWS[:4])
    with pytest.raises(IncompleteLayerError, match="stopped run"):
        catch_up(ROWS[4:])


@pytest.mark.parametrize("lay_out", [store_by_key, store_by_month])
def test_preserves_existing_invoices(spark, tmp_path, catch_up, lay_out):
    existing_path = write_parquet(
        tmp_path / "earlier.parquet", [make_invoice("1", quantity=7), make_invoice("9")]
    )
    lay_out(spark, existing_path, str(tmp_path / "processed"))
    assert_rows_equal(
        catch_up(ROWS[:7]), [(NINE, 4, 3, 1, 0, 0.0, 2), (TEN, 3, 1, 1, 1, 13.0, 3)]
    )
    processed_df = read_layer(spark, str(tmp_path / "processed")).filter(
        col(KEY) != "9"
    )
    assert_rows_equal(processed_df.select(KEY, "quantity"), [("1", 7), ("2", 8)])
