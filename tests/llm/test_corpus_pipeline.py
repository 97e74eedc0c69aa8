"""Each stage's decisions take effect, on a corpus with planted cases and odd rows."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, length, lit, when

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import documents, labels, generate_text, words


def write_corpus(spark, folder, rows, marks) -> str:
    source = when(col("doc_id") % 3 > 0, concat(lit("source "), col("doc_id") % 3))
    extras = {"lang": lit(None).cast("string"), "source": source}
    table = documents(spark, rows).withColumns(
        extras | {"n_chars": length("text").cast("long")}
    )
    table = corpora.with_conflicting_columns(table, "score", "size", "epoch", "kept")
    table.write.parquet(str(folder / "documents.parquet"))
    labels(spark, marks).toDF("doc_id", "toxic").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


@pytest.fixture
def inputs(monkeypatch) -> list:
    """The rows that each stage of a run is given."""
    seen = []

    def watched(stage):
        def run(spark, docs, folder):
            seen.append(docs.collect())
            return stage(spark, docs, folder)

        return run

    stages = [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return seen


def test_every_stage_does_its_part(spark, tmp_path, inputs):
    dice = random.Random(0)
    texts = {n: generate_text(dice, 60) for n in range(100)}
    # A mild insult, made up for the test.
    texts |= {
        n: f"{generate_text(dice, 30)}nincompoop {generate_text(dice, 30)}"
        for n in range(100, 130)
    }
    passage = generate_text(dice, 70)
    texts |= {
        200: texts[5].replace(" ", "  "),
        201: f"first {passage}1",
        202: f"second-{passage}2",
    }
    marks = [(n, int(n >= 100)) for n in range(20, 120)]
    folder = write_corpus(
        spark, tmp_path, [*texts.items(), *corpora.edge_case_rows()], marks
    )
    encoded = corpus_pipeline.run(spark, folder).collect()

    raw, clean, distinct, cut, mixed = (
        Counter(row.doc_id for row in rows) for rows in inputs
    )
    assert all(rows[0].__fields__ == inputs[0][0].__fields__ for rows in inputs)
    assert raw - clean == Counter(range(100, 130))
    assert clean - distinct == Counter([200, 1002, 1003, 1008, None, None])
    assert cut == distinct
    after_cut = {row.doc_id: row.text for row in inputs[3]}
    assert after_cut[202] == "second-2" and all(
        after_cut[n] == texts[n] for n in (0, 5, 201)
    )
    before, after = (sum(len(words(row.text)) for row in rows) for rows in inputs[3:])
    assert after == pytest.approx(1.5 * before, abs=2)
    assert Counter(
        row.doc_id for row in encoded
    ) == mixed and corpora.conflicting_columns_preserved(encoded)
    for row in encoded:
        assert (row.n_chars, row.n_tokens, row.size) == (
            len(row.text),
            len(row.ids),
            "mine",
        )


def test_an_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
