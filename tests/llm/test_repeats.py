"""Test the column-wise suffix array and substring deduplication against naive implementations."""

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from invoicemill.llm import repeats
from invoicemill.llm.arrays import lengths_to_offsets
from invoicemill.llm.collection_bwt import build_suffix_array
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text


def brute_force_repeats(rows: list[tuple], width: int) -> Counter:
    ranked_texts = [
        (2**63 if n is None else n, (text or "").encode()) for n, text in rows
    ]
    min_rank_by_window, results = {}, Counter()
    for rank, data in sorted(ranked_texts, reverse=True):
        min_rank_by_window.update(
            (data[i : i + width], rank) for i in range(len(data) - width + 1)
        )
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if min_rank_by_window[data[i : i + width]] < rank:
                duplicate_mask[i : i + width] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        spans = tuple(zip(boundaries[::2], boundaries[1::2]))
        results[
            doc_id, spans, np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        ] += 1
    return results


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\0\xffabc", bytes(range(256))], ids=len
)
@pytest.mark.parametrize("block_rows", [7, 10_000])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, alphabet, block_rows):
    rng = random.Random(len(alphabet))
    strings = [
        bytes(rng.choices(alphabet, k=rng.randint(1, 20))) for _ in range(25)
    ] * 2
    offsets = lengths_to_offsets([len(string) for string in strings])
    data = np.frombuffer(b"".join(strings), np.uint8)
    positions, lcp = build_suffix_array(data, offsets, f"file:{tmp_path}", block_rows)
    suffixes = [string[i:] for string in strings for i in range(len(string))]
    ordered_suffixes = [suffixes[position] for position in positions]
    assert sorted(positions) == list(range(len(data))) and ordered_suffixes == sorted(
        suffixes
    )
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *ordered_suffixes])
    ]
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "width, common", [(50, 10_000), (17, 4)], ids=["plain", "common anchors"]
)
def test_duplicate_span_removal_matches_brute_force(
    spark, as_if_large, monkeypatch, width, common
):
    monkeypatch.setattr(repeats, "COMMON_ANCHOR_PIECES", common)
    monkeypatch.setattr(repeats, "PIECES_PER_COLLECTION", 2_000)
    rng = random.Random(width)
    passage = generate_text(rng, 80)
    rows = corpora.edge_case_rows() + [(2_000, "x" * 5_000), (2_001, "x" * (width - 1))]
    for doc_id in rng.sample(range(100), 60):
        start = rng.randrange(200)
        excerpt = passage[start : start + rng.choice([width - 8, width, 200])]
        prefix, suffix = (generate_text(rng, rng.randrange(9)) for _ in range(2))
        rows.append((doc_id, prefix + excerpt + suffix))
    rows += [(200 + n, "".join(rng.choices("ab", [30, 1], k=300))) for n in range(20)]
    input_df = corpora.with_conflicting_columns(documents(spark, rows), "spans", "kept")
    result_rows = repeats.with_duplicate_spans(input_df, width).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == brute_force_repeats(rows, width)
    assert corpora.conflicting_columns_preserved(result_rows)


def test_span_splitting_multibyte_character_leaves_valid_utf8(spark):
    passage = "".join(map(str, range(40)))
    rows = [(1, f"{passage}é"), (2, f"own {passage}è!"), (3, None), (4, passage[:49])]
    cleaned_df = repeats.remove_repeats(documents(spark, rows))
    assert sorted(cleaned_df.collect()) == [rows[0], (2, "own !"), *rows[2:]]


def test_empty_input_returns_no_rows(spark):
    assert repeats.with_duplicate_spans(documents(spark, [])).collect() == []
