"""Imputation of missing categories using naive Bayes on the product description.

Descriptions contain model codes, so the vocabulary grows with the catalogue. The model is
therefore a word-count table applied with a join, rather than a matrix that must fit on one node.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    when,
)

from invoicemill.functions.groups import most_frequent
from invoicemill.functions.text import normalize_text
from invoicemill.operators.skew import salted_join
from invoicemill.schemas import DOUBLE, STRING, build_schema
from invoicemill.session import checkpoint

DESCRIPTION_COLUMN = "product_description"
MODEL_SCHEMA = build_schema(word=STRING, category=STRING, weight=DOUBLE)
SMOOTHING = 0.001


def _explode_words(descriptions: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(DESCRIPTION_COLUMN), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return descriptions.withColumn("word", explode(array_distinct(words)))


def train(invoices: DataFrame) -> DataFrame:
    """Compute a `weight` per `word` and `category`. Rows with a null word hold the class priors.

    Descriptions are weighted by their log row count so that best sellers do not dominate.
    """
    labelled = (
        invoices.select(
            DESCRIPTION_COLUMN, normalize_text("category").alias("category")
        )
        .dropna()
        .groupBy(DESCRIPTION_COLUMN, "category")
        .agg(log1p(count("*")).alias("weight"))
    )
    return (
        _explode_words(labelled)
        .unionByName(labelled, allowMissingColumns=True)
        .groupBy("word", "category")
        .agg(F.sum("weight").alias("weight"))
    )


def predict(invoices: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_category`, falling back to the highest-prior category if no word is known."""
    is_word = isnotnull("word")
    weight = col("weight")
    category_stats = checkpoint(
        model.groupBy("category").agg(
            F.sum(when(~is_word, weight)).alias("prior"),
            F.sum(when(is_word, weight)).alias("all_words"),
        )
    )
    fallback = category_stats.agg(most_frequent("category", "prior")).first()[0]

    words = checkpoint(_explode_words(invoices.select(DESCRIPTION_COLUMN).distinct()))
    # Each known word adds a smoothing penalty to every category, plus a lift to those it occurs in.
    word_stats = (
        model.filter(is_word)
        .withColumn("share", weight / F.sum(weight).over(Window.partitionBy("word")))
        .withColumn("lift", log1p(weight / SMOOTHING))
    )
    num_known_words = F.sum("share").over(Window.partitionBy(DESCRIPTION_COLUMN))
    log_likelihood = col("lift") + col("known_words") * log(
        SMOOTHING / col("all_words")
    )
    category_lookup = (
        salted_join(words, word_stats.join(category_stats, "category"), ["word"])
        .groupBy(DESCRIPTION_COLUMN, *category_stats.columns)
        .agg(F.sum("lift").alias("lift"), F.sum("share").alias("share"))
        .withColumn("known_words", num_known_words)
        .withColumn("score", F.round(log("prior") + log_likelihood, 6))
        .groupBy(DESCRIPTION_COLUMN)
        .agg(most_frequent("category", "score").alias("predicted_category"))
    )
    predictions = salted_join(invoices, category_lookup, [DESCRIPTION_COLUMN], "left")
    return predictions.withColumn(
        "predicted_category", coalesce("predicted_category", lit(fallback))
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute accuracy over the rows with a known category."""
    is_correct = (normalize_text("category") == col("predicted_category")).cast("int")
    metrics = predictions.agg(
        count(normalize_text("category")).alias("held_out_rows"),
        avg(is_correct).alias("accuracy"),
    )
    return metrics.first().asDict()
