"""Tests for the class model against reference counts and a grammar with known word classes."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from invoicemill.llm.class_model import END_TOKEN, ClassModel
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    edge_case_rows,
    with_conflicting_columns,
    words,
)

PARTS_OF_SPEECH = [
    ["the", "a", "this"],
    ["cat", "dog", "cow", "hen"],
    ["runs", "eats", "naps"],
]


def generate_grammatical_text(rng: random.Random) -> str:
    return " ".join(map(rng.choice, PARTS_OF_SPEECH * rng.randint(1, 6)))


def test_exchange_clustering_learns_parts_of_speech_and_word_order_affects_score(spark):
    rng = random.Random(0)
    training = documents(
        spark, [(n, generate_grammatical_text(rng)) for n in range(200)]
    )
    model = ClassModel.fit(training, num_classes=5)
    class_by_word = {row.word: row.word_class for row in model.word_classes().collect()}
    classes = [{class_by_word[word] for word in part} for part in PARTS_OF_SPEECH]
    assert sum(map(len, classes)) == len(set().union(*classes))

    held_out = documents(
        spark, [(0, "the cat runs a dog eats"), (1, "cat the eats dog a runs")]
    )
    ordered, shuffled = sorted(model.score(held_out).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < ordered.score
    assert ordered.perplexity < 5


def test_scores_match_reference_counts_on_edge_cases(spark, as_if_large):
    rng = random.Random(1)
    training = [
        *edge_case_rows(),
        *((n, generate_grammatical_text(rng)) for n in range(50)),
    ]
    rows = [*training, (77, "Unseen WORDS and the cat")]
    model = ClassModel.fit(
        documents(spark, training), num_classes=4, sweeps=1, single_words=20
    )
    counts = Counter(
        token for _, text in training for token in [*words(text), END_TOKEN]
    )
    assert (
        model.class_tokens.sum() == counts.total()
        and model.class_words.sum() == len(counts)
    )
    assert np.allclose(model.transitions.sum(-1), 1)

    scored = model.score(
        with_conflicting_columns(documents(spark, rows), "score")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(rows)
    assert conflicting_columns_preserved(scored)
    smoothed_total = counts.total() + len(counts) + 1
    class_totals = model.class_tokens + model.class_words + 1
    for row in scored:
        tokens = [*words(row.text), END_TOKEN]
        classes = [0, 0, *model.classes[model.units.look_up(pa.array(tokens))[0]]]
        expected = sum(
            math.log10(
                model.transitions[a, b, c] * (counts[token] + 1) / class_totals[c]
            )
            for token, a, b, c in zip(tokens, classes, classes[1:], classes[2:])
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(expected)


def test_fit_on_empty_corpus(spark):
    empty_df = documents(spark, [])
    model = ClassModel.fit(empty_df, num_classes=9)
    assert model.score(empty_df).isEmpty()
    row = model.score(documents(spark, [(1, "two words")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.perplexity == pytest.approx(10)
