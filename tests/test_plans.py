"""Test the physical plan properties that let the jobs scale to large tables."""

import re
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from invoicemill.operators import corrections
from invoicemill.operators.gold import GOLD_TABLES
from invoicemill.operators.preprocess import parse_invoices
from invoicemill.operators.rules import find_violations, build_row_rules
from invoicemill.operators.validation import candidates, filter_valid_invoices
from invoicemill.reports.sales import cube
from invoicemill.schemas import KEY
from invoicemill.session import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    run_concurrently,
    materialize_result,
    write_scratch_table,
    shared_folder,
)
from invoicemill.sources import files
from invoicemill.sources.datasets import (
    BRONZE,
    CORRECTIONS,
    PREPROCESSED,
    PROCESSED,
    read_table,
)
from invoicemill.sources.quarantine import Quarantine
from tests.building import RUN_TIME


@pytest.fixture
def plan_of(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names, with children listed before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scan_column_counts(plan: str) -> list[int]:
    return sorted(schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan))


def test_parsing_and_rule_checks_use_one_scan_without_shuffle_or_python_udfs(
    spark, small_dataset, plan_of
):
    parsed_df = parse_invoices(read_table(spark, small_dataset, BRONZE))
    operators = get_plan_operators(
        plan_of(find_violations(parsed_df, build_row_rules(RUN_TIME)))
    )
    assert operators.count("Scan") == 1
    assert set(operators) <= {"Scan", "ColumnarToRow", "Project", "Filter", "Generate"}


def test_rule_predicates_are_pushed_down(spark, small_dataset, plan_of):
    invoices_df = read_table(spark, small_dataset, PREPROCESSED)
    for rule in build_row_rules(RUN_TIME):
        assert "PushedFilters: []" not in plan_of(invoices_df.filter(rule.broken))


def test_validation_scans_all_columns_once_and_does_not_force_broadcast(
    spark, as_if_large, awkward_dataset, plan_of
):
    invoices_df = read_table(spark, awkward_dataset, PREPROCESSED)
    plan = plan_of(filter_valid_invoices(invoices_df, build_row_rules(RUN_TIME)))
    assert get_scan_column_counts(plan) == [1, 18]
    assert get_plan_operators(plan).count("Exchange") == 2 and "Broadcast" not in plan


def test_placeholder_keys_are_filtered_before_shuffle(
    spark, as_if_large, awkward_dataset
):
    invoices_df = read_table(spark, awkward_dataset, PREPROCESSED)
    assert invoices_df.filter(f"{KEY} = '0'").count() > 200
    assert (
        candidates(invoices_df, build_row_rules(RUN_TIME))
        .filter(f"{KEY} = '0'")
        .isEmpty()
    )


@pytest.mark.parametrize("table", GOLD_TABLES, ids=lambda table: table.name)
def test_gold_tables_prune_columns_and_aggregate_before_shuffle(
    spark, small_dataset, plan_of, table
):
    plan = plan_of(table.build(read_table(spark, small_dataset, PROCESSED)))
    assert get_scan_column_counts(plan) in ([2], [3])
    expensive_operators = [
        op
        for op in get_plan_operators(plan)
        if op not in ("Project", "AdaptiveSparkPlan")
    ]
    assert expensive_operators == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]


def test_cube_shuffles_once_after_explode(spark, small_dataset, plan_of):
    operators = get_plan_operators(
        plan_of(cube(read_table(spark, small_dataset, PROCESSED)))
    )
    assert operators[operators.index("Generate") :].count("Exchange") == 1


def test_small_corrections_log_avoids_sort_merge_join(spark, small_dataset, plan_of):
    invoices_df, corrections_df = (
        read_table(spark, small_dataset, name) for name in (PROCESSED, CORRECTIONS)
    )
    originals_df = corrections.build_version_history(
        invoices_df, corrections_df
    ).filter("change_id IS NULL")
    assert "SortMergeJoin" not in plan_of(originals_df)


def test_quarantine_read_prunes_partitions_by_date_and_rule(
    spark, small_dataset, tmp_path, plan_of
):
    quarantine = Quarantine(spark, str(tmp_path))
    invoices_df = read_table(spark, small_dataset, PREPROCESSED)
    quarantine.replace_set(invoices_df, datetime(2025, 5, 5, tzinfo=UTC), "any")
    plan = plan_of(
        quarantine.read_invoices().filter("data_date = '26-01-01' AND rule_name = 'x'")
    )
    assert re.search(r"PartitionFilters: .*data_date.*rule_name", plan)


def test_checkpoints_are_written_to_shared_folder(spark):
    checkpoint(spark.range(3))
    assert shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_scratch_tables_are_deleted_after_materialization(spark):
    scratch_paths = []

    def build() -> DataFrame:
        [scratch_df] = run_concurrently(
            spark, [lambda: write_scratch_table(spark.range(3))]
        )
        scratch_paths.extend(scratch_df.inputFiles())
        return scratch_df

    assert materialize_result(spark, build).count() == 3
    assert scratch_paths and not any(
        files.exists(spark, path) for path in scratch_paths
    )


def test_cluster_requires_shared_folder_setting():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
