"""Test the large-group operators against plain Python or single-window reference results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    spark_partition_id,
    zeroifnull,
)

from invoicemill.functions.text import digest
from invoicemill.operators import running
from invoicemill.operators.components import connected_components
from invoicemill.operators.frames import null_safe_join
from invoicemill.operators.quantiles import describe
from invoicemill.operators.skew import HotKeys
from invoicemill.session import with_settings
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return rows where a third share a hot key, a sixth have a null key and some values are null."""
    return spark.range(1200, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 101) END AS key",
        "nullif(pmod(hash(id), 50), 7) AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    counts_df = skewed.groupBy("key").count().filter("count != 6")
    hot_keys = HotKeys.find(skewed, ["key"])
    assert_rows_equal(
        skewed.filter(hot_keys.is_hot).select("key").distinct(), [("hot",), (None,)]
    )
    assert_rows_equal(
        hot_keys.join(skewed, counts_df, how),
        null_safe_join(skewed, counts_df, ["key"], how),
    )


def test_salted_join_spreads_exact_duplicates_across_partitions(skewed):
    keys_df = skewed.select("key")
    joined_df = HotKeys.find(keys_df, ["key"]).join(keys_df, keys_df.distinct())
    assert (
        joined_df.filter("key = 'hot'").select(spark_partition_id()).distinct().count()
        > 1
    )


@pytest.mark.parametrize("partitions", [3, 6])
def test_hot_key_limit_scales_with_shuffle_partitions(spark, monkeypatch, partitions):
    monkeypatch.setattr("invoicemill.operators.skew.HOT_KEY_PLACES", 1)
    df = spark.range(1200).selectExpr("id % 8 AS key")
    counts_df = df.groupBy("key").count()
    with with_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        for hot_keys in (
            HotKeys.find(df, ["key"]),
            HotKeys.among(counts_df, ["key"], "count"),
        ):
            assert counts_df.filter(hot_keys.is_hot).count() == partitions


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_single_window(skewed, keys):
    order_by = [desc("value"), "id"]
    actual_df = running.with_running_aggregates(
        skewed,
        keys,
        order_by,
        place=running.count_before(),
        sum=running.sum_before("value"),
        low=running.min_before("id"),
        high=running.max_before("id"),
        whole=running.group_sum("value"),
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.withColumns(
        {
            "place": count("*").over(preceding_window),
            "sum": zeroifnull(F.sum("value").over(preceding_window)),
            "low": F.min("id").over(preceding_window),
            "high": F.max("id").over(preceding_window),
            "whole": zeroifnull(F.sum("value").over(group_window)),
        }
    )
    assert_rows_equal(actual_df.select(expected_df.columns), expected_df)


def test_tied_rows_get_unique_row_numbers(spark):
    ties_df = spark.range(500, numPartitions=5).selectExpr("0 AS value")
    numbered_df = running.with_running_aggregates(
        ties_df, [], ["value"], place=running.count_before()
    )
    assert_rows_equal(numbered_df.select("place"), zip(range(500)))


def test_quantiles_match_numpy(skewed):
    values_by_key = {}
    for row in skewed.collect():
        values_by_key.setdefault(row.key, []).append(row.value)
    expected = []
    for key, values in values_by_key.items():
        non_null = [value for value in values if value is not None]
        quantiles = np.quantile(non_null, [0, 0.5, 0.95]).tolist()
        expected.append(
            (key, len(values), len(non_null), float(np.mean(non_null)), *quantiles)
        )
    value = col("value").cast("double")
    assert_rows_equal(
        describe(skewed, ["key"], value, low=0, median=0.5, high=0.95), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        (f"chain{n}", f"link{n + offset}") for n in range(300) for offset in (0, 1)
    ]
    edges += [(f"crowd{n}", "shared") for n in range(300)] * 2
    edges += [
        (f"any{rng.randrange(200)}", f"text{rng.randrange(200)}") for _ in range(190)
    ]
    component_by_node = {node: {node} for node, _ in edges}
    first_node_by_link = {}
    for node, link in edges:
        merged = (
            component_by_node[node]
            | component_by_node[first_node_by_link.setdefault(link, node)]
        )
        component_by_node |= dict.fromkeys(merged, merged)

    components_df = connected_components(
        spark.createDataFrame(edges, "node string, link string")
    )
    component_rows = (
        components_df.groupBy("component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    )
    expected = {
        tuple(sorted(nodes)) for nodes in component_by_node.values() if len(nodes) > 1
    }
    assert Counter(tuple(sorted(row.nodes)) for row in component_rows) == Counter(
        expected
    )


def test_digest_distinguishes_rows_with_same_concatenation(spark):
    rows = [
        ("a,b", "c"),
        ("a", "b,c"),
        ("", None),
        (None, ""),
        (None, None),
        ("", ""),
        ("0", None),
    ]
    digests_df = spark.createDataFrame(rows * 2, "x string, y string").select(
        digest(["x", "y"])
    )
    assert digests_df.distinct().count() == len(rows)
