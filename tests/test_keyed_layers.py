"""Tests that a layer bucketed by invoice key gives the same results and is not shuffled for joins."""

import re
from pathlib import Path

import pytest

from invoicemill.definitions import load_definition
from invoicemill.maintenance.corrected_table import CorrectedTable, upsert_corrections
from invoicemill.maintenance.deliveries import append_delivery, store_by_key
from invoicemill.maintenance.queries import incremental_gold_refresh, publish_diff
from invoicemill.operators.rules import build_row_rules
from invoicemill.operators.validation import filter_valid_invoices
from invoicemill.plans.validate import validate
from invoicemill.schemas import CORRECTION_SCHEMA, KEY
from invoicemill.session import get_shuffle_partitions
from invoicemill.sources import keyed
from invoicemill.sources.datasets import (
    CORRECTIONS,
    PREPROCESSED,
    PROCESSED,
    read_table,
    table_path,
)
from invoicemill.sources.layers import read_layer, write_layer
from tests.building import (
    RUN_TIME,
    make_correction,
    create_df,
    make_invoice,
    write_parquet,
)
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture
def layer(spark, as_if_large, awkward_dataset, tmp_path) -> str:
    path = str(tmp_path / "by key")
    store_by_key(spark, table_path(awkward_dataset, PROCESSED), path)
    return path


@pytest.fixture
def shuffles(capsys):
    def count_shuffles(df) -> int:
        df.explain()
        return len(re.findall(r"\bExchange hashpartitioning", capsys.readouterr().out))

    return count_shuffles


def test_validation_reuses_join_shuffle_to_bucket_output(
    spark, as_if_large, awkward_dataset, tmp_path, shuffles
):
    source_path = table_path(awkward_dataset, PREPROCESSED)
    layer_path = str(tmp_path / "processed")
    valid_df = validate(
        spark,
        source_path,
        layer_path,
        str(tmp_path / "quarantine"),
        RUN_TIME,
        by_key=True,
    )
    assert_matches_sql(valid_df, load_definition("validate_invoices"), awkward_dataset)
    assert (
        len(list(Path(layer_path).glob("*.parquet")))
        == keyed.get_bucket_count(spark, layer_path)
        == 4
    )
    assert shuffles(read_layer(spark, layer_path).groupBy(KEY).count()) == 0

    joined_df = filter_valid_invoices(
        read_table(spark, awkward_dataset, PREPROCESSED), build_row_rules(RUN_TIME)
    )
    assert shuffles(
        joined_df.repartition(get_shuffle_partitions(spark), KEY)
    ) == shuffles(joined_df)


def test_append_is_idempotent_and_writes_to_correct_buckets(
    spark, awkward_dataset, tmp_path, layer
):
    write_parquet(
        Path(layer, "_temporary/0/task_202601010000_0001_m_000000/part_0.parquet"),
        [make_invoice()],
    )
    delivery_path = table_path(awkward_dataset, PREPROCESSED)
    quarantine_path = str(tmp_path / "quarantine")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    for _ in range(2):
        result_df = append_delivery(
            spark, delivery_path, layer, quarantine_path, RUN_TIME
        )
    assert_matches_sql(
        result_df, load_definition("append_new_invoices"), awkward_dataset
    )
    assert result_df.join(spark.read.parquet(layer), KEY, "left_anti").isEmpty()


def test_corrections_preserve_bucketing(
    spark, awkward_dataset, tmp_path, layer, shuffles
):
    log_path = table_path(awkward_dataset, CORRECTIONS)
    corrected_path = str(tmp_path / "corrected")
    for _ in range(2):
        merged_df = upsert_corrections(
            spark, layer, log_path, corrected_path, str(tmp_path / "sets"), RUN_TIME
        )
    assert_matches_sql(
        merged_df, load_definition("upsert_invoice_corrections"), awkward_dataset
    )
    assert shuffles(merged_df.groupBy(KEY).count()) == 0

    corrected_table = CorrectedTable(spark, layer, corrected_path)
    corrected_table.merge(
        create_df(
            spark, [make_correction(9_000, "1", day=20, quantity=77)], CORRECTION_SCHEMA
        )
    )
    assert_rows_equal(
        corrected_table.read().filter(f"{KEY} = '1'").select("quantity"), [(77,)]
    )


def test_change_log_joins_do_not_shuffle_bucketed_layer(
    spark, awkward_dataset, layer, shuffles
):
    bucketed_dataset = {
        PROCESSED: layer,
        CORRECTIONS: table_path(awkward_dataset, CORRECTIONS),
    }
    unbucketed_diff_df, bucketed_diff_df = (
        publish_diff(spark, dataset) for dataset in (awkward_dataset, bucketed_dataset)
    )
    assert shuffles(bucketed_diff_df) == shuffles(unbucketed_diff_df) - 1
    assert_rows_equal(bucketed_diff_df, unbucketed_diff_df)
    refreshed_df = incremental_gold_refresh(spark, bucketed_dataset)
    assert_matches_sql(
        refreshed_df, load_definition("incremental_gold_refresh"), awkward_dataset
    )


def test_plain_overwrite_removes_bucketing(spark, layer):
    write_layer(create_df(spark, [make_invoice("1")]), layer)
    assert keyed.get_bucket_count(spark, layer) is None
    assert_rows_equal(read_layer(spark, layer).select(KEY), [("1",)])
