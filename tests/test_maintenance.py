"""Tests that table maintenance jobs preserve unaffected data and are safe to rerun."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from invoicemill.maintenance import corrected_table
from invoicemill.maintenance.corrected_table import CorrectedTable, upsert_corrections
from invoicemill.maintenance.deliveries import append_delivery, backfill, store_by_month
from invoicemill.maintenance.gold_refresh import build_refreshable_gold, refresh_gold
from invoicemill.maintenance.rebalance import rebalance
from invoicemill.maintenance.replay import replay_rejected
from invoicemill.maintenance.restatements import compute_restated_sales
from invoicemill.maintenance.retention import forget_lapsed
from invoicemill.operators.gold import GOLD_TABLES, SALES_BY_CATEGORY
from invoicemill.schemas import CORRECTION_SCHEMA, KEY
from invoicemill.sources import layers
from invoicemill.sources.quarantine import Quarantine
from tests.building import (
    RUN_TIME,
    utc_datetime,
    make_correction,
    create_df,
    make_invoice,
    write_parquet,
    make_withdrawal,
)
from tests.comparing import assert_rows_equal


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.fixture
def quarantine(spark, tmp_path) -> Quarantine:
    return Quarantine(spark, str(tmp_path / "quarantine"))


def test_append_skips_stored_invoices_and_preserves_existing_files(
    spark, tmp_path, quarantine
):
    layer_path = tmp_path / "processed"
    write_parquet(layer_path / "old.parquet", [make_invoice("1")])
    mtimes_before = get_parquet_mtimes(layer_path)
    rows = [
        make_invoice("1", quantity=9),
        make_invoice("2"),
        make_invoice("3", quantity=-1),
    ]
    delivery_path = write_parquet(tmp_path / "delivery.parquet", rows)
    for existing_keys in (["1"], ["1", "2"]):
        result_df = append_delivery(
            spark, delivery_path, str(layer_path), quarantine.root, RUN_TIME
        )
        assert_rows_equal(
            result_df, create_df(spark, [make_invoice("1"), make_invoice("2")])
        )
        assert_rows_equal(
            quarantine.read_invoices().select("rule_name", KEY),
            [
                ("negative_values", "3"),
                *(("already_stored", key) for key in existing_keys),
            ],
        )
    assert mtimes_before.items() <= get_parquet_mtimes(layer_path).items()


def test_same_day_deliveries_preserve_quarantined_invoices(spark, tmp_path, quarantine):
    layer_path = str(Path(write_parquet(tmp_path / "processed/old.parquet", [])).parent)
    quarantine.replace_set(
        create_df(spark, [make_invoice("earlier")]),
        utc_datetime("2025-12-31"),
        "negative_values",
    )
    for key in "aba":
        delivery_path = write_parquet(
            tmp_path / "delivery.parquet", [make_invoice(key, quantity=-1)]
        )
        append_delivery(spark, delivery_path, layer_path, quarantine.root, RUN_TIME)
    assert_rows_equal(
        quarantine.read_invoices().select("data_date", KEY),
        [("25-12-31", "earlier"), ("26-01-01", "a"), ("26-01-01", "b")],
    )
    assert_rows_equal(
        quarantine.read_set(RUN_TIME, "negative_values").select(KEY), ["a", "b"]
    )


def test_same_day_change_logs_preserve_quarantined_entries(spark, tmp_path, quarantine):
    layer_path = write_parquet(tmp_path / "processed.parquet", [])
    corrected_path = str(tmp_path / "corrected")
    for key in "aba":
        log_path = write_parquet(
            tmp_path / "log.parquet",
            [make_correction(1, key, quantity=-1)],
            CORRECTION_SCHEMA,
        )
        upsert_corrections(
            spark, layer_path, log_path, corrected_path, quarantine.root, RUN_TIME
        )
    assert_rows_equal(quarantine.read_invoices().select(KEY), ["a", "b"])


def test_append_ignores_uncommitted_files_from_interrupted_run(
    spark, tmp_path, quarantine
):
    layer_path = tmp_path / "processed"
    write_parquet(layer_path / "old.parquet", [make_invoice("1")])
    write_parquet(
        layer_path / "_temporary/0/task_202601010000_0001_m_000000/part.parquet",
        [make_invoice("2")],
    )
    delivery_path = write_parquet(tmp_path / "delivery.parquet", [make_invoice("2")])
    result_df = append_delivery(
        spark, delivery_path, str(layer_path), quarantine.root, RUN_TIME
    )
    assert_rows_equal(result_df.select(KEY), [("1",), ("2",)])


def test_append_preserves_monthly_partitioning(spark, tmp_path, quarantine):
    layer_path = str(tmp_path / "monthly")
    store_by_month(
        spark,
        write_parquet(tmp_path / "processed.parquet", [make_invoice("1")]),
        layer_path,
    )
    rows = [make_invoice("2", date_of_invoice=utc_datetime("2025-01-01"))]
    delivery_path = write_parquet(tmp_path / "delivery.parquet", rows)
    append_delivery(spark, delivery_path, layer_path, quarantine.root, RUN_TIME)
    months_df = spark.read.parquet(layer_path).select(KEY, "year", "month")
    assert_rows_equal(months_df, [("1", 2024, 3), ("2", 2025, 1)])


def test_backfill_overwrites_only_target_partitions(spark, tmp_path, foreign_session):
    def make_dated_invoice(key, day, **overrides):
        return make_invoice(key, date_of_invoice=day and utc_datetime(day), **overrides)

    out_of_range = [
        make_dated_invoice("feb", "2024-02-29 23:59"),
        make_dated_invoice("may", "2024-05-01"),
        make_dated_invoice("undated", None),
    ]
    existing = [
        *out_of_range,
        make_dated_invoice("mar", "2024-03-01"),
        make_dated_invoice("apr", "2024-04-30 23:59"),
    ]
    incoming = [
        make_dated_invoice("mar", "2024-03-02", quantity=9),
        make_dated_invoice("new", "2024-03-31"),
    ]
    rejected = [
        make_dated_invoice("feb", "2024-03-05"),
        make_dated_invoice("jun", "2024-06-01"),
    ]
    rejected += [
        make_dated_invoice("twice", "2024-03-05"),
        make_dated_invoice("twice", "2023-01-01"),
    ]
    layer_path = tmp_path / "monthly"
    store_by_month(
        spark, write_parquet(tmp_path / "processed.parquet", existing), str(layer_path)
    )
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(layer_path).items()
        if path.parent.name not in ("month=3", "month=4")
    }
    delivery_path = write_parquet(tmp_path / "delivery.parquet", incoming + rejected)
    for _ in range(2):
        result_df = backfill(
            spark,
            delivery_path,
            str(layer_path),
            date(2024, 3, 1),
            date(2024, 4, 1),
            RUN_TIME,
        )
        assert_rows_equal(result_df, create_df(spark, out_of_range + incoming))
    assert (
        len(unaffected_mtimes) == 3
        and unaffected_mtimes.items() <= get_parquet_mtimes(layer_path).items()
    )


def test_backfill_requires_monthly_partitioning(spark, tmp_path):
    delivery_path = write_parquet(tmp_path / "flat/part.parquet", [make_invoice()])
    march = date(2024, 3, 1)
    with pytest.raises(ValueError, match="not stored by month"):
        backfill(spark, delivery_path, str(tmp_path / "flat"), march, march, RUN_TIME)


def test_rebalance_distributes_skewed_rows_evenly(spark, tmp_path):
    rows = (
        [make_invoice("0")] * 4000
        + [make_invoice(None)] * 500
        + [make_invoice(str(n)) for n in range(1500)]
    )
    source_path = write_parquet(tmp_path / "skewed.parquet", rows)
    rebalance(spark, source_path, str(tmp_path / "even"), 3)
    rebalanced_df = rebalance(spark, source_path, str(tmp_path / "even"), 8)
    rows_per_file = dict(rebalanced_df.groupBy("file_no").count().collect())
    assert (
        sorted(rows_per_file) == list(range(8))
        and len(get_parquet_mtimes(tmp_path / "even")) == 8
    )
    assert all(abs(row_count - 750) <= 150 for row_count in rows_per_file.values())
    assert_rows_equal(rebalanced_df.drop("file_no"), spark.read.parquet(source_path))


ORIGINAL_INVOICES = [
    make_invoice("kept"),
    make_invoice("changed"),
    make_invoice("withdrawn"),
]
CHANGE_LOG = [
    make_correction(1, "changed", day=3, quantity=5),
    make_correction(2, "changed", day=2, quantity=6),
    make_correction(3, "changed", day=4, quantity=-1),
    make_withdrawal(5, "withdrawn"),
    make_correction(4, "withdrawn"),
    make_correction(6, "added"),
    make_correction(6, "added"),
    make_withdrawal(7, "unknown"),
]
CORRECTED_INVOICES = [
    make_invoice("kept"),
    make_invoice("changed", quantity=5),
    make_invoice("added"),
]


def test_interrupted_merge_loses_no_data(spark, tmp_path, quarantine, monkeypatch):
    processed_path = write_parquet(tmp_path / "processed.parquet", ORIGINAL_INVOICES)
    table = CorrectedTable(spark, processed_path, str(tmp_path / "corrected"))

    def merge():
        return upsert_corrections(
            spark, processed_path, log_path, table.path, quarantine.root, RUN_TIME
        )

    def fail_after_partial_write(df, path):
        df.limit(1).write.parquet(path, mode="overwrite")
        raise InterruptedError

    extended_log = [*CHANGE_LOG, make_correction(8, "added", day=9)]
    for committed_rows, entries in (
        (ORIGINAL_INVOICES, CHANGE_LOG),
        (CORRECTED_INVOICES, extended_log),
    ):
        log_path = write_parquet(tmp_path / "log.parquet", entries, CORRECTION_SCHEMA)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(corrected_table, "write_layer", fail_after_partial_write)
            merge()
        assert_rows_equal(table.read(), create_df(spark, committed_rows))
        assert_rows_equal(merge(), create_df(spark, CORRECTED_INVOICES))
    assert_rows_equal(merge(), create_df(spark, CORRECTED_INVOICES))
    rejected_df = quarantine.read_invoices().select("rule_name", KEY)
    assert_rows_equal(rejected_df, [("correction_negative_values", "changed")] * 2)


def test_merge_rewrites_only_affected_files(spark, tmp_path):
    write_parquet(tmp_path / "processed/a.parquet", ORIGINAL_INVOICES[:1])
    write_parquet(tmp_path / "processed/b.parquet", ORIGINAL_INVOICES[1:])
    table = CorrectedTable(
        spark, str(tmp_path / "processed"), str(tmp_path / "corrected")
    )
    for entries in (
        CHANGE_LOG[:1] + CHANGE_LOG[3:4],
        CHANGE_LOG[1:2] + CHANGE_LOG[4:],
        CHANGE_LOG[3:],
    ):
        table.merge(create_df(spark, entries, CORRECTION_SCHEMA))
    assert_rows_equal(table.read(), create_df(spark, CORRECTED_INVOICES))
    first_merge_df, second_merge_df = (
        spark.read.parquet(str(x)) for x in sorted(Path(table.path).glob("merge-*"))
    )
    assert_rows_equal(first_merge_df.select(KEY), [("changed",), ("withdrawn",)])
    assert_rows_equal(second_merge_df.select(KEY), [("added",), ("unknown",)])

    write_parquet(tmp_path / "processed/c.parquet", [make_invoice("added")])
    with pytest.raises(ValueError, match="has changed"):
        table.read()


def test_replay_is_idempotent(spark, tmp_path, quarantine):
    keys = ["mended", "mended", "waits", "waits", "worse", "gone"]
    rejected = [make_invoice(key, quantity=-1) for key in keys]
    preprocessed_path = write_parquet(
        tmp_path / "typed.parquet", [*rejected, make_invoice("valid")]
    )
    entries = [make_correction(1, "mended"), make_correction(2, "worse", quantity=-2)]
    entries += [make_withdrawal(3, "gone"), make_correction(4, "valid")]
    log_path = write_parquet(tmp_path / "log.parquet", entries, CORRECTION_SCHEMA)
    released_path = str(tmp_path / "released")
    for _ in range(2):
        replay_rejected(
            spark, preprocessed_path, log_path, released_path, quarantine.root, RUN_TIME
        )
        assert_rows_equal(
            spark.read.parquet(released_path),
            create_df(spark, [make_invoice("mended")]),
        )
        assert_rows_equal(
            quarantine.read_invoices().select("rule_name", KEY, "quantity"),
            [
                ("waiting", "waits", -1),
                ("waiting", "waits", -1),
                ("still_faulty", "worse", -2),
            ],
        )


class TestGoldRefresh:
    UNCHANGED = [
        make_invoice("1", category="Untouched", fkid_customer="8"),
        make_invoice("2", category="Poisoned", total_cost_invoice=0.1),
        make_invoice("3", category="Drowned", total_cost_invoice=0.1),
        make_invoice("4", category="Blank", quantity=None, total_cost_invoice=None),
        make_invoice("5", category="Endless", total_cost_invoice=math.inf),
    ]
    WITHDRAWN = [
        make_invoice("6", category="Poisoned", total_cost_invoice=math.nan),
        make_invoice("7", category="Drowned", total_cost_invoice=1e18),
        make_invoice("8", category="Blank"),
        make_invoice("9", category="Endless", total_cost_invoice=math.inf),
        make_invoice("10", category="Emptied", date_of_invoice=None, product_sku=None),
    ]

    @pytest.fixture
    def refresh(self, spark, tmp_path):
        processed_file = write_parquet(
            tmp_path / "processed/a.parquet", self.UNCHANGED + self.WITHDRAWN
        )
        layer_path = str(Path(processed_file).parent)
        gold_path = str(tmp_path / "gold")
        build_refreshable_gold(spark, layer_path, gold_path)

        def refresh(entries):
            log_path = write_parquet(
                tmp_path / "log.parquet", entries, CORRECTION_SCHEMA
            )
            return refresh_gold(spark, layer_path, log_path, gold_path, RUN_TIME)

        return refresh

    def test_incremental_refresh_matches_full_rebuild(self, spark, refresh):
        change_log = [
            make_withdrawal(int(row[KEY]), row[KEY]) for row in self.WITHDRAWN
        ]
        for change_id, category in ((20, "Passing"), (21, "Final"), (21, "Final")):
            change_log.append(make_correction(change_id, "new", category=category))
            tables = refresh(change_log)
            invoices_df = create_df(
                spark, [*self.UNCHANGED, make_invoice("new", category=category)]
            )
            for table in GOLD_TABLES:
                assert_rows_equal(tables[table.name], table.build(invoices_df))

    def test_unaffected_groups_are_not_recomputed(self, spark, tmp_path, refresh):
        path = str(tmp_path / "gold" / SALES_BY_CATEGORY.name)
        sentinel_table = (
            spark.read.parquet(path).withColumn("total_sales", lit(-1.0)).toArrow()
        )
        spark.createDataFrame(sentinel_table).write.parquet(
            path, mode="overwrite", partitionBy="bucket"
        )
        sales_df = refresh([make_withdrawal(1, "7")])[SALES_BY_CATEGORY.name]
        assert_rows_equal(sales_df.filter("total_sales != -1"), [("Drowned", 0.1, 4)])

    def test_accumulates_separate_logs_and_ignores_stale_entries(self, spark, refresh):
        refresh(
            [
                make_correction(1, "new", total_cost_invoice=100.0),
                make_withdrawal(2, "6", day=5),
            ]
        )
        tables = refresh([make_correction(3, "newer"), make_correction(4, "6", day=4)])
        inserted = [
            make_invoice("new", total_cost_invoice=100.0),
            make_invoice("newer"),
        ]
        invoices_df = create_df(spark, self.UNCHANGED + self.WITHDRAWN[1:] + inserted)
        for table in GOLD_TABLES:
            assert_rows_equal(tables[table.name], table.build(invoices_df))

    def test_unaffected_buckets_are_not_rewritten(self, tmp_path, refresh):
        mtimes_before = get_parquet_mtimes(tmp_path / "gold" / SALES_BY_CATEGORY.name)
        refresh([make_withdrawal(1, "7")])
        mtimes_after = get_parquet_mtimes(tmp_path / "gold" / SALES_BY_CATEGORY.name)
        assert (
            len(mtimes_before) > 2
            and len(mtimes_before.items() - mtimes_after.items()) == 1
        )

    def test_recovers_partially_written_table(
        self, spark, tmp_path, refresh, monkeypatch
    ):
        def fail_after_partial_write(df, path, columns, buckets):
            for (bucket,) in buckets:
                layers.write_layer(
                    df.drop("bucket").limit(0), f"{path}/bucket={bucket}"
                )
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(layers, "replace_partitions", fail_after_partial_write)
            refresh([make_withdrawal(1, "6")])
        with pytest.raises(layers.IncompleteLayerError):
            layers.read_layer(spark, str(tmp_path / "gold" / SALES_BY_CATEGORY.name))
        remaining_df = create_df(spark, self.UNCHANGED + self.WITHDRAWN[1:])
        assert_rows_equal(
            refresh([])[SALES_BY_CATEGORY.name], SALES_BY_CATEGORY.build(remaining_df)
        )

    def test_rejects_stale_ledgers_after_source_layer_changes(self, tmp_path, refresh):
        write_parquet(tmp_path / "processed/b.parquet", [make_invoice("11")])
        with pytest.raises(ValueError, match="build them first"):
            refresh([])


def test_invoice_date_change_restates_both_months(spark):
    change_log = [
        make_correction(1, "1", day=2, total_cost_invoice=99.0),
        make_correction(
            2,
            "1",
            day=2,
            date_of_invoice=utc_datetime("2024-04-01"),
            total_cost_invoice=5.0,
        ),
        make_correction(3, "2", day=3, quantity=-1),
        make_withdrawal(4, "1", day=4),
    ]
    invoices_df = create_df(spark, [make_invoice("1"), make_invoice("2")])
    assert_rows_equal(
        compute_restated_sales(
            invoices_df, create_df(spark, change_log, CORRECTION_SCHEMA), RUN_TIME
        ),
        [
            (2024, 3, None, 2, 16.0, 2, 16.0),
            (2024, 3, date(2026, 1, 2), -1, -8.0, 1, 8.0),
            (2024, 4, date(2026, 1, 2), 1, 5.0, 1, 5.0),
            (2024, 4, date(2026, 1, 4), -1, -5.0, 0, 0.0),
        ],
    )


def test_retention_anonymizes_only_lapsed_customers(spark, tmp_path, own_shared_folder):
    orders = [
        ("gone", utc_datetime("2020-01-01"), None),
        ("gone", None, None),
        ("back", utc_datetime("2020-01-01"), "back"),
        ("back", utc_datetime("2025-01-01"), "back"),
        ("undated", None, "undated"),
        (None, utc_datetime("2020-01-01"), None),
    ]
    rows = [
        make_invoice(fkid_customer=customer, date_of_invoice=timestamp)
        for customer, timestamp, _ in orders
    ]
    expected = [
        make_invoice(fkid_customer=customer, date_of_invoice=timestamp)
        for _, timestamp, customer in orders
    ]
    layer_path = write_parquet(tmp_path / "layer.parquet", rows)
    assert_rows_equal(
        forget_lapsed(spark, layer_path, str(tmp_path / "kept"), RUN_TIME),
        create_df(spark, expected),
    )
    assert not get_parquet_mtimes(own_shared_folder)
