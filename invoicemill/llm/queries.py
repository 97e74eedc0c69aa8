"""Run the operators on a corpus: a dataset with `documents`, `labels`, `pages` and `embeddings`.

Models are trained on all documents except a held-out fold, so that their results can be evaluated.
Long outputs are reported as SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from invoicemill.llm import urls
from invoicemill.llm.class_model import ClassModel
from invoicemill.llm.mixing import Mix, with_token_counts
from invoicemill.llm.neighbours import ForestIndex
from invoicemill.llm.pieces import PieceModel, decode_documents, encode_documents
from invoicemill.llm.quality import QualityClassifier
from invoicemill.llm.repeats import with_duplicate_spans
from invoicemill.llm.simhash import group_near_duplicates
from invoicemill.llm.toxicity import ToxicityClassifier
from invoicemill.sources.datasets import Dataset, table_path

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}


def read_corpus(
    spark: SparkSession, dataset: Dataset, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(dataset, table))


def read_labels(spark: SparkSession, dataset: Dataset, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col` from the `labels` table, aliasing the latter as `label`."""
    return read_corpus(spark, dataset, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def class_model_scores(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Compute each document's log10 probability under class trigram and plain unigram models."""
    documents = read_corpus(spark, dataset).select(
        "doc_id", "text", _is_in_fold(2, of=7)
    )
    model = ClassModel.fit(documents.filter(~col("held_out")))
    train_tokens = lit(int(model.class_tokens.sum())).cast("long").alias("train_tokens")
    metric_cols = [
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    ]
    return model.score(documents).select("doc_id", "held_out", *metric_cols)


def piece_round_trip(
    spark: SparkSession, dataset: Dataset, model_path: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model and decode it back to text."""
    tokenizer = PieceModel.load(model_path)
    encoded = encode_documents(read_corpus(spark, dataset), tokenizer, packed=True)
    return decode_documents(encoded, tokenizer).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Score each document's probability of being toxic, and classify it at a threshold of 0.5."""
    documents = read_corpus(spark, dataset)
    held_out = _is_in_fold(0, of=5)
    model = ToxicityClassifier.fit(
        documents, read_labels(spark, dataset, "toxic").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id", held_out, "score", _predicted_label(0.5)
    )


def repeated_passages(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Report per-document statistics for removing 50-byte substrings seen in an earlier document."""
    deduplicated = with_duplicate_spans(
        read_corpus(spark, dataset).select("doc_id", "text"), min_bytes=50
    )
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Score each document's probability of being good, and classify it at a threshold of 0.7."""
    documents = read_corpus(spark, dataset)
    held_out = _is_in_fold(2, of=4)
    labels = read_labels(spark, dataset, "quality").filter(~held_out)
    model = QualityClassifier.fit(documents, labels)
    return model.score(documents).select(
        "doc_id", held_out, "score", _predicted_label(0.7)
    )


def url_verdicts(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Classify each page's URL with `URL_RULES`, or with a classifier trained on their verdicts.

    Host names are segmented into words using a vocabulary built from the pages' own text.
    """
    pages = read_corpus(spark, dataset, "pages")
    unigrams = urls.Unigrams.fit(
        pages.select(urls.extract_visible_text("html").alias("text"))
    )
    page_urls = pages.select("page_id", "url")
    model = urls.UrlClassifier.fit(urls.apply_rules(page_urls, URL_RULES), unigrams)
    return model.judge(page_urls, URL_RULES).drop("url")


def simhash_groups(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Group near-duplicate documents by SimHash of 3-word shingles, within Hamming distance 2."""
    groups = group_near_duplicates(
        read_corpus(spark, dataset), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, capped at two epochs."""
    token_counts = with_token_counts(read_corpus(spark, dataset)).select(
        "doc_id", "source", "size"
    )
    mix = Mix.draw(token_counts, SOURCE_WEIGHTS, budget=1.5, max_epochs=2)
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_neighbours(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus(spark, dataset, "embeddings")
    return ForestIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the given fold. A null `doc_id` belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
