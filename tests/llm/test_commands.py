"""End-to-end tests for the text operator CLI, from argument parsing to written output."""

import os
import random

import pytest
from pyspark.errors import AnalysisException

from invoicemill.llm import cli
from invoicemill.llm.pieces import DEFAULT_MODEL
from tests.llm.corpora import documents, labels, generate_text

RNG = random.Random(0)
TEXTS = [generate_text(RNG, 40) for _ in range(3)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command and collects its output. `@` expands to `tmp_path`."""

    def run_command(command: str) -> list:
        args = cli.build_parser().parse_args(
            command.replace("@", f"{tmp_path}/").split()
        )
        cli.execute(spark, args)
        return spark.read.parquet(args.output).collect()

    documents(spark, enumerate([*TEXTS, TEXTS[0]])).write.parquet(f"{tmp_path}/in")
    return run_command


def test_drop_near_duplicates_deduplicates_and_cleans_up_temp_tables(
    run, own_shared_folder
):
    assert sorted(run("drop-near-duplicates @in @out --max-distance 1")) == list(
        enumerate(TEXTS)
    )
    assert not list(own_shared_folder.rglob("*.parquet"))


def test_find_edits_reports_removed_spans(run):
    run("remove-repeats @in @cut")
    run("fingerprint @in @before")
    run("fingerprint @cut @after")
    assert run("find-edits @before @after @edits") == [
        (3, 0.0, [(0, len(TEXTS[0]))], [])
    ]


def test_encode_decode_round_trip(run):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    run(f"encode @in {model_path} @ids")
    assert {row.decoded for row in run(f"decode @ids {model_path} @texts")} == set(
        TEXTS
    )


def test_model_commands_train_and_score(spark, run, tmp_path):
    labels(spark, [(0, 0), (1, 1), (2, 0), (3, 0)]).write.parquet(f"{tmp_path}/labels")
    assert run("drop-toxic @in @labels @none --threshold 0") == []
    assert [0 <= row.score <= 1 for row in run("score-quality @in @labels @good")] == [
        True
    ] * 4
    assert [
        row.n_known for row in run("score-perplexity @in @in @likely --classes 2")
    ] == [41] * 4


def test_neighbours_returns_nearest_vector(spark, run, tmp_path):
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [0.0, 1.0])]
    spark.createDataFrame(vectors, ["vec_id", "embedding"]).write.parquet(
        f"{tmp_path}/vectors"
    )
    neighbours = run("neighbours @vectors @vectors @out --k 1")
    assert {row.query_id: row.vec_id for row in neighbours} == {0: 1, 1: 0, 2: 1}


def test_rejects_overlapping_or_existing_output_path(run):
    with pytest.raises(ValueError, match="overlaps"):
        run("fingerprint @in @in/trees")
    run("fingerprint @in @trees")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("fingerprint @in @trees")
