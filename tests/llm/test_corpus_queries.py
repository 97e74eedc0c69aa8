"""Test sample corpus queries: exact metrics against reference SQL, classifiers on held-out rows."""

import zlib

import duckdb
import pytest

from invoicemill.definitions import load_definition
from invoicemill.llm import queries
from tests.comparing import assert_rows_equal


def test_counts_and_base_scores_match_reference_sql(
    spark, foreign_session, small_dataset
):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda x: zlib.crc32(x.encode()), ["VARCHAR"], "BIGINT"
        )
        path = f"{small_dataset}/documents.parquet"
        connection.execute("CREATE TABLE documents AS FROM read_parquet(?)", [path])
        expected = connection.execute(load_definition("unigram_scores")).fetchall()
    scored_df = queries.class_model_scores(spark, small_dataset)
    assert_rows_equal(scored_df.drop("score", "perplexity"), expected)
    score, base_score = (
        scored_df.where("held_out").groupBy().sum("score", "base_score").first()
    )
    assert score > base_score


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_meets_thresholds(spark, large_dataset, query, label):
    held_out_df = query(spark, large_dataset).where("held_out")
    predictions_pdf = held_out_df.join(
        queries.read_labels(spark, large_dataset, label), "doc_id"
    ).toPandas()
    is_correct = predictions_pdf.predicted == predictions_pdf.label
    assert (
        is_correct.mean() >= 0.97
        and is_correct.groupby(predictions_pdf.label).mean().min() >= 0.85
    )
