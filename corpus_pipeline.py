"""Convert raw documents to token ids for training: filter, deduplicate twice, mix and encode.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the corpus directory. Its
output is written to Parquet and read back as the next stage's `docs`, so losing an executor
recomputes at most part of one stage. All stages but the last preserve the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from invoicemill.llm.mixing import Mix, with_token_counts
from invoicemill.llm.pieces import PieceModel, encode_documents
from invoicemill.llm.queries import SOURCE_WEIGHTS, read_corpus, read_labels
from invoicemill.llm.repeats import remove_repeats
from invoicemill.llm.simhash import drop_near_duplicates
from invoicemill.llm.tasks import run_with_scratch_cleanup, pack_rows, unpack_rows
from invoicemill.llm.toxicity import ToxicityClassifier


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus's labelled documents.

    Null and empty texts score like texts with no toxic terms. Duplicate rows get the same result.
    """
    labels = read_labels(spark, sf_dir, "toxic")
    return ToxicityClassifier.fit(read_corpus(spark, sf_dir), labels).drop_toxic(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes also found in a lower-id document. Emptied rows are kept."""
    return _update_char_count(remove_repeats(docs, min_bytes=50))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 150% of the word count, weighted by source, over at most two epochs.

    A document appears once per epoch that samples it, with its original id and the sampled words.
    Documents with no words are never sampled. A null source is treated as a separate source.
    """
    rows = pack_rows(docs, doc_id="doc_id", source="source", text="text")
    # Clear the text in the packed struct so it is stored only in the top-level column.
    rows = rows.withColumn("row", col("row").withField("text", lit("")))
    mix = Mix.draw(with_token_counts(rows), SOURCE_WEIGHTS, budget=1.5, max_epochs=2)
    return _update_char_count(unpack_rows(mix.texts(), text=col("text")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token `ids` and a token count. Null text is encoded as empty."""
    encoded = encode_documents(docs, PieceModel.load())
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of the corpus."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus(spark, sf_dir)
        *upstream, (_, stage) = stages
        # Each stage's scratch table is deleted as soon as the next one has been written.
        return run_with_scratch_cleanup(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the modified text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))
