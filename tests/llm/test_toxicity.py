"""The string kernel against its definition, and the classifier on held-out and disguised text."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from invoicemill.llm.jitter import Jitter
from invoicemill.llm.string_kernel import DECAY, MAX_SKIPPED, SubsequenceKernel
from invoicemill.llm.toxicity import ToxicityClassifier
from tests.llm import corpora
from tests.llm.corpora import documents, labels, generate_text

# Mild insults, made up for the test.
INSULTS = ["nincompoop", "dunderhead", "blockhead"]


def extract_features(word: str) -> Counter:
    data, weights = f"^{word}$".encode(), Counter()
    for first, middle, last in combinations(range(len(data)), 3):
        if last - first - 2 <= MAX_SKIPPED:
            weights[data[first], data[middle], data[last]] += DECAY ** (
                last - first - 2
            )
    return weights


def cosine_similarity(ours: Counter, theirs: Counter) -> float:
    product = sum(weight * theirs[key] for key, weight in ours.items())
    return product and product / math.hypot(*ours.values()) / math.hypot(
        *theirs.values()
    )


@pytest.fixture(scope="module")
def classifier(spark):
    dice = random.Random(0)
    insults = [f"{dice.choice(INSULTS)} " if n % 4 == 0 else "" for n in range(240)]
    rows = [
        (n, generate_text(dice, 20) + word + generate_text(dice, 20))
        for n, word in enumerate(insults)
    ]
    marks = [(n, int(bool(word))) for n, word in enumerate(insults)]
    marks += [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (5_000, 1),
        (1001, 0),
        (1007, 0),
        (1008, 0),
    ]
    training = documents(spark, rows + corpora.edge_case_rows())
    return ToxicityClassifier.fit(training, labels(spark, marks), passes=2)


def test_the_kernel_equals_its_definition():
    dice = random.Random(0)
    strings = ["".join(dice.choices("abcé", k=dice.randint(0, 12))) for _ in range(60)]
    expected = [
        [
            cosine_similarity(extract_features(x), extract_features(y)) ** 2
            for y in strings[:20]
        ]
        for x in strings
    ]
    assert np.allclose(
        SubsequenceKernel(strings[:20], 2).matrix(strings), expected, atol=1e-6
    )


def test_insults_are_found_disguised_and_at_the_end_of_a_long_text(spark, classifier):
    dice = random.Random(1)
    disguised = [
        "NINCOMPOOP!",
        "d.u.n.d.e.r.h.e.a.d",
        "b l o c k h e a d",
        "dun-der3head",
    ]
    disguised += ["nincompooop", "dunderxhead", "bloockhead", "nincomxpoop"]
    toxic = [
        f"{generate_text(dice, 9)}{word} {generate_text(dice, 9)}"
        for word in INSULTS + disguised
    ]
    toxic.append(generate_text(dice, 50_000) + INSULTS[0])
    clean = [generate_text(dice, 200) for _ in range(30)] + [
        "a block of wood",
        "thunder ahead",
    ]
    scored = classifier.score(documents(spark, enumerate(toxic + clean))).collect()
    assert {row.doc_id for row in scored if row.score >= 0.5} == set(range(len(toxic)))


def test_a_short_insult_survives_a_foreign_letter_in_any_place(spark):
    dice = random.Random(2)
    insults = ["twit", "dolt", "chump"]
    planted = [f"{dice.choice(insults)} " if n % 4 == 0 else "" for n in range(240)]
    rows = [
        (n, generate_text(dice, 20) + word + generate_text(dice, 20))
        for n, word in enumerate(planted)
    ]
    marks = [(n, int(bool(word))) for n, word in enumerate(planted)]
    model = ToxicityClassifier.fit(
        documents(spark, rows), labels(spark, marks), passes=2
    )
    disguised = [
        f"{word[:cut]}q{word[cut:]}" for word in insults for cut in range(1, len(word))
    ]
    toxic = [
        f"{generate_text(dice, 9)}{word} {generate_text(dice, 9)}" for word in disguised
    ]
    clean = [generate_text(dice, 200) for _ in range(30)]
    scored = model.score(documents(spark, enumerate(toxic + clean))).collect()
    assert {row.doc_id for row in scored if row.score >= 0.5} == set(range(len(toxic)))


def test_jitter_drops_one_inner_letter_unless_a_harmless_word_has_one_there():
    words = pa.array(
        ["dxolt", "doélt", "dolxt", "xdolt", "dolts", "dolt", "dxoxlt", "oxaf", ""]
    )
    numbers, jittered = Jitter.within(["dolt", "oaf"]).sparing(["dolet"]).apply(words)
    assert (numbers.tolist(), jittered.to_pylist()) == ([0, 1], ["dolt", "dolt"])
    assert Jitter().apply(words)[0].tolist() == []


def test_odd_rows_are_clean_and_keep_their_columns(spark, classifier):
    rows = [*corpora.edge_case_rows(), (7, INSULTS[1])]
    given = corpora.with_conflicting_columns(documents(spark, rows), "score")
    kept = classifier.drop_toxic(given)
    assert kept.columns == given.columns
    kept = kept.collect()
    assert Counter((row.doc_id, row.text) for row in kept) == Counter(
        corpora.edge_case_rows()
    )
    assert corpora.conflicting_columns_preserved(kept) and {
        row.score for row in kept
    } == {"mine"}
    assert classifier.score(documents(spark, [])).collect() == []


def test_without_labels_nothing_is_known(spark):
    model = ToxicityClassifier.fit(documents(spark, []), labels(spark, []), passes=1)
    assert model.score(
        documents(spark, [(1, "some words")])
    ).first().score == pytest.approx(0.5)
