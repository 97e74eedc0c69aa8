"""Test SimHash against a reference implementation, and grouping against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from invoicemill.llm.pivot_table import build_similarity_edges, find_close_pairs
from invoicemill.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text


def reference_simhash(text: str | None) -> int:
    words = corpora.words(text)
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(edges) -> set[frozenset]:
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def close(fingerprints, max_distance: int):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def clusters() -> np.ndarray:
    """Generate clustered fingerprints from a few seeds by repeatedly flipping one to four bits."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(700):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


@pytest.mark.parametrize("limit, pivots", [(1, 32), (2, 32), (2, 1), (5, 8)])
def test_pivot_filtering_finds_all_close_pairs(clusters, limit, pivots):
    batches = find_close_pairs(np.zeros(len(clusters)), clusters, limit, pivots)
    actual = [
        sorted(pair) for a, b in batches for pair in zip(clusters[a], clusters[b])
    ]
    assert sorted(actual) == sorted(map(sorted, close(clusters.tolist(), limit)))


@pytest.mark.parametrize("limit", [0, 2, 3])
def test_partitioning_preserves_connected_components(spark, clusters, limit):
    nodes_df = spark.createDataFrame(
        [(node,) for node in clusters.tolist()], "node long"
    )
    edges = build_similarity_edges(nodes_df, limit).collect()
    assert groups(edges) == groups(close(clusters.tolist(), limit))


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(
    spark, as_if_large
):
    rng = random.Random(2)
    base_text = generate_text(rng, 600)
    rows = corpora.edge_case_rows() + [
        (n, base_text + generate_text(rng, n % 9)) for n in range(60)
    ]
    rows += [(100 + n, "Many COPIES of this") for n in range(60)] + [
        (None, "only this row")
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    expected_groups = groups(
        close(set(fingerprints), 2) + list(zip(fingerprints, fingerprints))
    )
    fingerprints_with_id = [
        (n, fp) for (n, _), fp in zip(rows, fingerprints) if n is not None
    ]
    group_ids = {
        group: min((n for n, fp in fingerprints_with_id if fp in group), default=None)
        for group in expected_groups
    }
    assert any(len(group) > 2 for group in expected_groups)
    group_id_by_fingerprint = {
        fp: group_id for group, group_id in group_ids.items() for fp in group
    }

    input_df = corpora.with_conflicting_columns(documents(spark, rows))
    actual = Counter(
        (n, fp % 2**64, group_id)
        for n, fp, group_id in group_near_duplicates(input_df).collect()
    )
    assert actual == Counter(
        (n, fp, group_id_by_fingerprint[fp]) for (n, _), fp in zip(rows, fingerprints)
    )
    deduplicated_rows = drop_near_duplicates(input_df).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        group_ids.values()
    )
    assert corpora.conflicting_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
