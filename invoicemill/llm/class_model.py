"""A class-based n-gram language model (Brown et al., 1992) for scoring texts by perplexity.

A token's probability is the transition probability of its class given the preceding classes, times
its emission probability within that class. Tokenization lowercases A-Z, splits on ASCII whitespace
and appends one end token.

Classes are learned by exchange clustering (Kneser and Ney, 1993) over units. A unit is either a
frequent word or a hash bucket of the remaining words, keyed by suffix, so even out-of-vocabulary
words get a learned class. All counts cover the full training corpus, and per-word counts are stored
in a table that grows with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from invoicemill.llm import arrays, tasks
from invoicemill.session import write_scratch_table

END_TOKEN = ""
_END_UNIT = _END_CLASS = 0
_SUFFIX_BYTES = 3
_BATCH_BYTES = 8 << 20
# Size and word-length limits for each task's in-memory vocabulary. Other word counts need a join.
_HELD_WORDS, _HELD_WORD_BYTES = 1 << 18, 40
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, log_classes double, "
)
_PARTIAL_SCORES_SCHEMA += "others array<string>"


@dataclass(frozen=True, eq=False)
class UnitVocabulary:
    """Mapping from words to clustering units.

    `words` holds the end token followed by the most frequent words. The first `singles` entries
    each get their own unit; all other words are hashed into `groups` suffix buckets.
    """

    words: pa.Array
    counts: np.ndarray
    singles: int
    groups: int

    def __len__(self) -> int:
        return self.singles + self.groups

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit ID and vocabulary index, which is -1 if the word is absent."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        data, offsets = arrays.flatten_bytes(words)
        suffixes = np.zeros(len(words), np.int64)
        for suffix_length in range(1, _SUFFIX_BYTES + 1):
            in_bounds = np.diff(offsets) >= suffix_length
            suffixes[in_bounds] = (
                suffixes[in_bounds] << 8 | data[offsets[1:][in_bounds] - suffix_length]
            )
        buckets = (arrays.hash_splitmix64(suffixes) % self.groups).astype(np.int64)
        return (
            np.where(
                (indices >= 0) & (indices < self.singles),
                indices,
                self.singles + buckets,
            ),
            indices,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text's tokens as packed uint16 unit IDs."""
        words, tokens, offsets = _tokenize(texts)
        return arrays.as_binary_array(
            self.look_up(words)[0].astype(np.uint16)[tokens], offsets
        )


@dataclass(frozen=True, eq=False)
class ClassModel:
    """A fitted model: `word_counts` (word, count), unit-to-class mapping and class statistics."""

    word_counts: DataFrame
    units: UnitVocabulary
    classes: np.ndarray
    transitions: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        num_classes: int = 32,
        order: int = 3,
        sweeps: int = 6,
        single_words: int = 8_192,
        min_count: int = 10,
        num_suffix_buckets: int = 4_096,
    ) -> "ClassModel":
        """Fit the model on all texts, including duplicates. Null texts are treated as empty.

        The `single_words` most frequent words with at least `min_count` occurrences are clustered
        individually. Clustering runs up to `sweeps` passes, each scanning the encoded corpus once.
        """
        if single_words + num_suffix_buckets >= 1 << 16 or order < 2:
            raise ValueError(
                "a model needs an order of 2 or more, and fewer than 65,536 units"
            )
        texts = documents.select(tasks.to_valid_utf8().alias("text"))
        word_counts = write_scratch_table(
            texts.mapInArrow(_count_words, "word string, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        units = _build_vocabulary(
            word_counts, single_words, min_count, num_suffix_buckets
        )
        width = num_classes + 1
        with tasks.scratch_steps(documents.sparkSession):
            encoded = tasks.map_text_batches(
                col("text"), units.encode, "binary", _BATCH_BYTES
            )
            corpus = write_scratch_table(texts.select(encoded.alias("units")))
            classes = _cluster_units(corpus, len(units), width, sweeps)
            count_fn = partial(_count_ngrams, classes, width, order)
            ngram_counts = tasks.sum_partition_counts(
                corpus, count_fn, width**order
            ).reshape([width] * order)
        count_fn = partial(_count_class_words, units, classes, width)
        class_words = tasks.sum_partition_counts(
            word_counts.select("word"), count_fn, width
        )
        class_tokens = ngram_counts.reshape(-1, width).sum(0)
        return cls(
            word_counts,
            units,
            classes,
            _smooth_witten_bell(ngram_counts),
            class_tokens,
            class_words,
        )

    def word_classes(self) -> DataFrame:
        """Return every word in the training corpus with its count and `word_class`."""
        units, classes = self.units, self.classes
        word_class = tasks.map_text_batches(
            col("word"),
            lambda words: pa.array(classes[units.look_up(words)[0]]),
            "long",
        )
        return self.word_counts.withColumn("word_class", word_class)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add each text's total log10 probability (`score`) and per-token `perplexity`.

        Transitions use Witten-Bell interpolation and emissions use add-one smoothing. `base_score`
        is a baseline from an add-one unigram model without classes. `n_known` counts how many of
        the `n_tokens` tokens were seen in training. All rows are preserved, and null or empty text
        is scored as a single end token. A model fitted on no text uses uniform class probabilities.
        """
        log_steps = np.log10(
            self.transitions / (self.class_tokens + self.class_words + 1)
        )
        score_fn = partial(_compute_partial_scores, self.units, self.classes, log_steps)
        partial_scores = tasks.map_text_batches(
            tasks.to_valid_utf8(), score_fn, _PARTIAL_SCORES_SCHEMA, _BATCH_BYTES
        )
        join_key = struct("doc_id", xxhash64(tasks.text_or_empty()).alias("content"))
        partial_scores_df = write_scratch_table(
            documents.select(join_key.alias("key"), partial_scores.alias("p"))
            .select("key", "p.*")
            .withColumn("number", monotonically_increasing_id())
        )
        remaining_scores_df = (
            partial_scores_df.select("number", explode("others").alias("word"))
            .join(self.word_counts, "word")
            .groupBy("number")
            .agg(
                count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs")
            )
        )
        scores_df = (
            partial_scores_df.drop("others")
            .join(remaining_scores_df, "number", "left")
            .dropDuplicates(["key"])
        )
        joined_df = tasks.pack_rows(documents, key=join_key).join(scores_df, "key")
        log_counts = col("log_counts") + zeroifnull("logs")
        log_normalizer = float(
            np.log10(self.class_tokens.sum() + self.class_words.sum() + 1)
        )
        score = log_counts + col("log_classes")
        return tasks.unpack_rows(
            joined_df,
            n_tokens="n_tokens",
            n_known=col("n_known") + zeroifnull("known"),
            base_score=log_counts - col("n_tokens") * log_normalizer,
            score=score,
            perplexity=F.pow(10.0, -score / col("n_tokens")),
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, the dictionary index of each token, and per-text offsets."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    words = words.dictionary_encode()
    tokens = np.insert(words.indices.to_numpy(), offsets[1:], len(words.dictionary))
    dictionary = pa.concat_arrays([words.dictionary, pa.array([END_TOKEN])])
    return dictionary, tokens, offsets + np.arange(len(offsets))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches, "text", _BATCH_BYTES):
        words, tokens, _ = _tokenize(batch["text"])
        yield pa.record_batch({"word": words, "count": np.bincount(tokens)})


def _build_vocabulary(
    word_counts: DataFrame, single_words: int, min_count: int, num_suffix_buckets: int
) -> UnitVocabulary:
    top_words = (
        word_counts.filter(octet_length("word") <= _HELD_WORD_BYTES)
        .filter((col("count") >= min_count) | (col("word") == END_TOKEN))
        .orderBy(col("word") != END_TOKEN, desc("count"), "word")
        .limit(_HELD_WORDS)
        .toArrow()
    )
    if not len(top_words):
        top_words = pa.table({"word": [END_TOKEN], "count": [0]})
    words = top_words["word"].combine_chunks().cast(pa.string())
    counts = top_words["count"]
    return UnitVocabulary(
        words, counts.to_numpy(), min(single_words + 1, len(words)), num_suffix_buckets
    )


def _iter_unit_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the concatenated unit IDs of each batch.

    Texts are never split, so rolling by one gives every first token an end token as predecessor.
    """
    for batch in arrays.bounded_batches(batches, "units"):
        yield arrays.flatten_bytes(batch["units"])[0].view(np.uint16).astype(np.int64)


def _count_neighbours(
    classes: np.ndarray, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Count how often each class immediately precedes and follows each unit."""
    for units in _iter_unit_streams(batches):
        token_classes = classes[units]
        row_offsets = units * 2 * width
        bin_indices = np.concatenate(
            [
                row_offsets + np.roll(token_classes, 1),
                row_offsets + width + np.roll(token_classes, -1),
            ]
        )
        yield np.bincount(bin_indices, minlength=len(classes) * 2 * width)


def _cluster_units(
    corpus: DataFrame, units: int, width: int, sweeps: int
) -> np.ndarray:
    """Assign each unit a class by exchange clustering, reserving one class for the end token."""
    classes = 1 + np.arange(units) % (width - 1)
    classes[_END_UNIT] = _END_CLASS
    for _ in range(sweeps):
        count_fn = partial(_count_neighbours, classes, width)
        neighbour_counts = tasks.sum_partition_counts(
            corpus, count_fn, units * 2 * width
        ).reshape(units, -1)
        previous_classes = classes
        classes = run_exchange_pass(classes, neighbour_counts)
        if np.array_equal(previous_classes, classes):
            break
    return classes


def run_exchange_pass(classes: np.ndarray, neighbour_counts: np.ndarray) -> np.ndarray:
    """Greedily reassign each unit to the class that maximizes the class bigram likelihood.

    As in the distributed exchange algorithm of Uszkoreit and Brants (2008), neighbour counts use
    the class assignments from the start of the pass.
    """

    def x_log_x(counts: np.ndarray) -> np.ndarray:
        return counts * np.log(np.maximum(counts, 1.0))

    classes = classes.copy()
    bigram_counts = np.zeros(
        (neighbour_counts.shape[1] // 2, neighbour_counts.shape[1])
    )
    np.add.at(bigram_counts, classes, neighbour_counts)
    class_totals = bigram_counts.sum(1)
    unit_totals = neighbour_counts.sum(1)
    for unit in np.argsort(-unit_totals, kind="stable")[
        : np.count_nonzero(unit_totals)
    ]:
        if unit == _END_UNIT:
            continue
        nonzero = np.flatnonzero(neighbour_counts[unit])
        bigram_counts[classes[unit]] -= neighbour_counts[unit]
        class_totals[classes[unit]] -= unit_totals[unit]
        base_counts = bigram_counts[:, nonzero]
        gain = (
            x_log_x(base_counts + neighbour_counts[unit, nonzero])
            - x_log_x(base_counts)
        ).sum(1)
        gain -= x_log_x(class_totals + unit_totals[unit]) - x_log_x(class_totals)
        gain[_END_CLASS] = -np.inf
        classes[unit] = gain.argmax()
        bigram_counts[classes[unit]] += neighbour_counts[unit]
        class_totals[classes[unit]] += unit_totals[unit]
    return classes


def _encode_ngrams(classes: np.ndarray, width: int, order: int) -> np.ndarray:
    """Encode each token's class n-gram as an integer, left-padding texts with the end class."""
    ngram_ids = classes.copy()
    is_padding = np.zeros(len(classes), bool)
    for lag in range(1, order):
        lagged_classes = np.roll(classes, lag)
        is_padding |= lagged_classes == _END_CLASS
        ngram_ids += np.where(is_padding, _END_CLASS, lagged_classes) * width**lag
    return ngram_ids


def _count_ngrams(
    classes: np.ndarray, width: int, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for units in _iter_unit_streams(batches):
        yield np.bincount(
            _encode_ngrams(classes[units], width, order), minlength=width**order
        )


def _count_class_words(
    units: UnitVocabulary,
    classes: np.ndarray,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    for words in arrays.coalesce_batches(batches, _HELD_WORDS):
        yield np.bincount(
            classes[units.look_up(words[0].combine_chunks())[0]], minlength=width
        )


def _smooth_witten_bell(ngram_counts: np.ndarray) -> np.ndarray:
    """Estimate P(class | preceding classes) using Witten-Bell interpolation."""
    lower_order_probs = (
        _smooth_witten_bell(ngram_counts.sum(0))
        if ngram_counts.ndim > 1
        else 1 / len(ngram_counts)
    )
    num_successors = np.maximum(
        np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
    )
    return (ngram_counts + num_successors * lower_order_probs) / (
        ngram_counts.sum(-1, keepdims=True) + num_successors
    )


def _compute_partial_scores(
    units: UnitVocabulary, classes: np.ndarray, log_steps: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Compute each text's in-memory score terms, listing words that need a join in `others`."""
    words, tokens, offsets = _tokenize(texts)
    unit_ids, vocab_indices = units.look_up(words)
    counts = np.where(vocab_indices >= 0, units.counts[vocab_indices], 0)
    ngram_ids = _encode_ngrams(
        classes[unit_ids][tokens], len(log_steps), log_steps.ndim
    )
    needs_join = (vocab_indices < 0)[tokens]
    return arrays.as_struct_array(
        n_tokens=np.diff(offsets),
        n_known=np.diff(arrays.lengths_to_offsets((counts > 0)[tokens])[offsets]),
        log_counts=np.add.reduceat(np.log10(counts + 1)[tokens], offsets[:-1]),
        log_classes=np.add.reduceat(log_steps.take(ngram_ids), offsets[:-1]),
        others=arrays.as_list_array(
            words.take(tokens[needs_join]),
            arrays.lengths_to_offsets(needs_join)[offsets],
        ),
    )
