"""Test that Merkle root hashes distinguish texts and that tree diffs locate edits."""

import random

import pytest
from pyspark.sql.functions import lit

from invoicemill.llm import merkle
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def compare_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "old string, new string").coalesce(1)
    diff = merkle.compare_trees(merkle.merkle_tree("old"), merkle.merkle_tree("new"))
    return [row[0] for row in pairs_df.select(diff).collect()]


def extract_spans(text, spans):
    return [text[start:end] for start, end in spans]


def test_roots_match_iff_texts_match_and_paragraphs_cover_text(spark):
    rng = random.Random(0)
    rows = edge_case_rows() + [
        (n, "".join(rng.choices("a. \n#", k=n % 7))) for n in range(900)
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    trees = input_df.select("text", merkle.merkle_tree("text")).collect()
    pairs = {(text or "", tree.root) for text, tree in trees}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )
    for text, tree in trees:
        spans = [
            (x.start, x.end) for section in tree.sections for x in section.paragraphs
        ]
        assert "".join(extract_spans(text or "", spans)) == (text or "")


def test_sections_split_on_blank_lines_and_headings(spark):
    tree = (
        spark.range(1)
        .select(merkle.merkle_tree(lit("one\n\n \ntwo\n# three")))
        .first()[0]
    )
    assert [section.paragraphs[-1].end for section in tree.sections] == [7, 11, 18]


def test_diff_locates_added_and_removed_spans(spark):
    rng = random.Random(1)
    prefix, suffix = (generate_text(rng, 3_000) + "end.\n" for _ in range(2))
    old, new = (
        f"{prefix}Stays. {edit} Stays too.\n{suffix}"
        for edit in ("Old 😀 words.", "New!")
    )
    [diff] = compare_pairs(spark, [(old, f"A title.\n{new}")])
    assert extract_spans(old, diff.removed) == ["Old 😀 words. "]
    assert extract_spans(f"A title.\n{new}", diff.added) == ["A title.\n", "New! "]
    assert diff.likeness == pytest.approx(1 - 27 / (len(old) + len(new) + 9))


def test_similarity_of_empty_reordered_and_repeated_text(spark):
    pairs = [
        (None, ""),
        ("", "a"),
        ("a\n", "b\n"),
        ("a\nb\n", "b\na\n"),
        ("a\n" * 3, "a\n"),
    ]
    actual = [(diff.equal, diff.likeness) for diff in compare_pairs(spark, pairs)]
    assert actual == [
        (True, 1.0),
        (False, 0.0),
        (False, 0.0),
        (False, 1.0),
        (False, 0.5),
    ]


def test_detects_changed_documents_between_snapshots(spark):
    before = [
        (1, "same"),
        (1, "same"),
        (2, "a. b"),
        (3, "gone"),
        (None, "x"),
        (5, None),
    ]
    after = [(1, "same"), (2, "a. c"), (4, "new"), (None, "x")]
    snapshots = (documents(spark, rows) for rows in (before, after, []))
    old_df, new_df, empty_df = map(merkle.fingerprint_documents, snapshots)
    changed_df = merkle.changed_documents(old_df, new_df).select("doc_id", "likeness")
    assert dict(changed_df.collect()) == {2: 0.75, 3: 0.0, 4: 0.0}
    assert merkle.changed_documents(empty_df, empty_df).collect() == []
