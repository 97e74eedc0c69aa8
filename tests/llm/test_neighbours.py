"""Test the projection forest's approximate nearest neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from invoicemill.llm.neighbours import ForestIndex
from invoicemill.llm.projection_forest import Forest
from tests.comparing import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def test_sharded_search_has_high_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr("invoicemill.llm.neighbours.QUERIES_PER_BLOCK", 25)
    vectors = np.random.default_rng(0).normal(size=(3_000, 24))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = ForestIndex.build(embeddings_df, shard_size=1_000)
    neighbours = sorted(index.search(embeddings_df.filter("vec_id % 50 = 0")).collect())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    assert [row[:2] for row in neighbours] == list(
        product(range(0, 3_000, 50), range(1, 6))
    )
    expected_scores = [similarities[row.query_id, row.vec_id] for row in neighbours]
    assert [row.score for row in neighbours] == pytest.approx(
        expected_scores, rel=1e-12
    )
    hits = sum(
        row.vec_id in np.argsort(-similarities[row.query_id])[:5] for row in neighbours
    )
    assert hits >= 0.95 * len(neighbours)


def test_search_of_clustered_vectors_scans_few_candidates():
    rng = np.random.default_rng(1)
    points = (
        np.repeat(rng.normal(size=(200, 32)), 20, axis=0)
        + rng.normal(size=(4_000, 32)) / 5
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = Forest.grow(points, trees=16, leaf_size=16, seed=0)
    num_leaves = forest.leaves_for_recall(points, neighbours=5, recall=0.98)
    assert len(forest.candidates(points[7], num_leaves, at_least=6)) < len(points) / 10
    assert np.all(np.bincount(np.concatenate(list(forest.leaves(points[7])))) == 16)


def test_breaks_ties_by_lowest_id_with_many_duplicate_vectors(spark):
    embeddings_df = create_embeddings_df(
        spark, ((n, [3.0, 4.0] if n % 3 else [-1.0, float(n)]) for n in range(600))
    )
    neighbours_df = ForestIndex.build(embeddings_df, shard_size=200).search(
        embeddings_df.filter("vec_id = 2"), k=4
    )
    assert_rows_equal(
        neighbours_df, [(2, 1, 1, 1.0), (2, 2, 4, 1.0), (2, 3, 5, 1.0), (2, 4, 7, 1.0)]
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1e200]),
        (1, [0.0, 1e200]),
        (2, [-3e-200, 4e-200]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    embeddings_df = with_conflicting_columns(embeddings_df, "shard", "score", "vector")
    neighbours_df = ForestIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id != 2")
    )
    assert_rows_equal(
        neighbours_df, [(0, 1, 1, 0.0), (0, 2, 2, -0.6), (1, 1, 2, 0.8), (1, 2, 0, 0.0)]
    )


def test_empty_index_returns_no_neighbours(spark):
    index = ForestIndex.build(create_embeddings_df(spark, []))
    assert index.search(create_embeddings_df(spark, [(0, [1.0])])).collect() == []
