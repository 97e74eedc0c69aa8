"""Tests that approximate queries match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from invoicemill.schemas import KEY
from invoicemill.sketches import queries
from invoicemill.sketches.key_filter import probe_bloom_filter, write_bloom_filter
from invoicemill.sketches.sampling import stratified_sample
from invoicemill.sources import files
from invoicemill.sources.datasets import PROCESSED, read_table
from tests.comparing import assert_rows_equal, collect_rows, run_sql


@pytest.fixture(params=["large_dataset", "awkward_dataset"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


def get_exact_results(sql: str, dataset: str) -> list[tuple]:
    return collect_rows(run_sql(sql, dataset))


def test_distinct_counts_are_within_tolerance_at_every_grain(
    spark, foreign_session, dataset
):
    sql = """
        SELECT ['month', 'year', NULL, 'all'][grouping(year, month) + 1], country, year, month,
            count(*), count(DISTINCT fkid_customer), count(DISTINCT product_sku)
        FROM (
            SELECT *, year(date_of_invoice) AS year, month(date_of_invoice) AS month
            FROM processed_invoices WHERE date_of_invoice IS NOT NULL
        )
        GROUP BY GROUPING SETS ((country, year, month), (country, year), ())
    """
    exact_counts = {row[:5]: row[5:] for row in get_exact_results(sql, dataset)}
    rows = collect_rows(queries.approx_distinct_customers(spark, dataset))
    assert len(rows) == len(exact_counts) and {row[:5] for row in rows} == set(
        exact_counts
    )
    for row in rows:
        for estimate, exact in zip(row[5:], exact_counts[row[:5]]):
            assert abs(estimate - exact) <= max(0.05 * exact, min(exact, 2))


def test_quantiles_are_within_rank_error_bound(spark, dataset):
    sql = """
        SELECT category, list(total_cost_invoice ORDER BY total_cost_invoice)
        FROM processed_invoices WHERE isfinite(total_cost_invoice) GROUP BY category
    """
    sorted_totals = dict(get_exact_results(sql, dataset))
    rows = collect_rows(queries.approx_order_value_quantiles(spark, dataset))
    assert len(rows) == 5 * len(sorted_totals)
    for category, percentile, count, value in rows:
        assert (
            count == len(sorted_totals[category]) and value in sorted_totals[category]
        )
        assert (
            bisect_left(sorted_totals[category], value)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(sorted_totals[category], value)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_bloom_filter_has_no_false_negatives(spark, dataset):
    sql = """
        SELECT pkid_invoice, count(*), pkid_invoice IN (SELECT pkid_invoice FROM processed_invoices)
        FROM preprocessed_invoices WHERE pkid_invoice IS NOT NULL GROUP BY pkid_invoice
    """
    exact = {
        key: (row_count, is_published)
        for key, row_count, is_published in get_exact_results(sql, dataset)
    }
    probe_results = collect_rows(queries.approx_published_key_screen(spark, dataset))
    assert sorted(row[:2] for row in probe_results) == sorted(
        (k, v[0]) for k, v in exact.items()
    )
    assert all(
        maybe_published is True
        for key, _, maybe_published in probe_results
        if exact[key][1]
    )
    false_positive_flags = [
        maybe_published
        for key, _, maybe_published in probe_results
        if not exact[key][1]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_stored_bloom_filter_is_compact_and_reusable(spark, tmp_path):
    def make_keys_df(start, end):
        return spark.range(start, end).select(col("id").cast("string").alias(KEY))

    path = str(tmp_path / "filter")
    write_bloom_filter(make_keys_df(10**9, 10**9 + 200_000), path)
    assert files.size_in_bytes(spark, path) < 2 * 200_000
    assert (
        probe_bloom_filter(make_keys_df(10**9, 10**9 + 5_000), path)
        .filter("NOT maybe_published")
        .isEmpty()
    )
    assert (
        probe_bloom_filter(make_keys_df(0, 5_000), path)
        .filter("maybe_published")
        .count()
        < 50
    )


def test_stratified_sample_matches_expected_rate_per_category(spark, dataset):
    category_sizes = dict(
        get_exact_results(
            "SELECT category, count(*) FROM processed_invoices GROUP BY 1", dataset
        )
    )
    sample_df = queries.audit_sample(spark, dataset)
    strata = sample_df.groupBy("category", "stratum_rows", "weight")
    sample_counts = collect_rows(strata.agg(F.count("*"), count_distinct(KEY)))
    assert len(sample_counts) == len(category_sizes)
    for category, size, weight, row_count, key_count in sample_counts:
        fraction = min(1, max(0.01, 50 / size))
        assert (size, row_count) == (
            category_sizes[category],
            key_count,
        ) and math.isclose(weight, 1 / fraction)
        assert abs(row_count - size * fraction) <= (
            5 * math.sqrt(size * fraction) if fraction < 1 else 0
        )
    repartitioned_df = read_table(spark, dataset, PROCESSED).repartition(
        5, "product_sku"
    )
    assert_rows_equal(stratified_sample(repartitioned_df), sample_df)
