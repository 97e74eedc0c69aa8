"""The compression classifier on held-out texts, and the calibration of scores."""

import random

import numpy as np
import pytest

from invoicemill.llm.quality import QualityClassifier
from invoicemill.llm.training import Calibration, sample_labelled_documents
from tests.llm import corpora
from tests.llm.corpora import documents, labels, generate_text


def generate_text_for_label(dice: random.Random, label: int, length: int = 150) -> str:
    """Prose, or for label 0 prose that is deliberately spoiled for the test."""
    return (
        generate_text(dice, length)
        if label
        else generate_text(dice, length).upper().replace(" ", "!!! $$ ")
    )


@pytest.fixture(scope="module")
def classifier(spark):
    dice = random.Random(0)
    rows = [
        (n, generate_text_for_label(dice, n % 2)) for n in range(200)
    ] + corpora.edge_case_rows()
    marks = [(n, n % 2) for n in range(200)] + [(1001, 1), (1002, None), (None, 0)]
    return QualityClassifier.fit(documents(spark, rows), labels(spark, marks))


def test_held_out_texts_are_judged_as_a_whole(spark, classifier):
    dice = random.Random(1)
    rows = [
        (n, generate_text_for_label(dice, n % 2, dice.choice([60, 3_000])))
        for n in range(20)
    ]
    rows.append(
        (
            20,
            generate_text_for_label(dice, 1, 1_000)
            + generate_text_for_label(dice, 0, 9_000),
        )
    )
    for row in classifier.score(documents(spark, rows)).collect():
        assert row.score > 0.7 if row.doc_id % 2 else row.score < 0.3


def test_odd_rows_get_a_probability(spark, classifier):
    given = corpora.with_conflicting_columns(
        documents(spark, corpora.edge_case_rows()), "score"
    )
    scored = classifier.score(given).collect()
    assert len(scored) == len(
        corpora.edge_case_rows()
    ) and corpora.conflicting_columns_preserved(scored)
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1
    assert classifier.score(documents(spark, [])).collect() == []


def test_without_labels_nothing_is_known(spark):
    model = QualityClassifier.fit(documents(spark, []), labels(spark, []))
    assert model.score(
        documents(spark, [(1, "some words")])
    ).first().score == pytest.approx(0.5)


def test_the_sample_is_bounded_and_weighted(spark):
    marks = [(n, 0) for n in range(20)] + [
        (20, 1),
        (20, 1),
        (21, 0),
        (21, 1),
        (22, None),
        (99, 1),
    ]
    texts = documents(spark, [(n, "text") for n in range(30)])
    sample = sample_labelled_documents(texts, labels(spark, marks), per_label=5)
    assert sorted(sample.select("label", "weight").collect()) == [(0, 4.0)] * 5 + [
        (1, 1.0)
    ]


def test_calibration_recovers_a_logistic_curve():
    dice = np.random.default_rng(0)
    values = dice.normal(size=20_000)
    outcomes = (
        dice.random(len(values)) < Calibration(2, -1).probability(values)
    ).astype(int)
    fitted = Calibration.fit(values, outcomes, np.ones(len(values)))
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -1), abs=0.1)
