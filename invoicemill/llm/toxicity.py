"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel between two sentences is the sum of the string kernel over their distinct words. It is
approximated with landmark words (the Nystroem method), so the SVM is linear in a few hundred
features and a sentence's margin is a sum of per-word contributions. A text is scored by its most
toxic sentence, regardless of its length.

Labels may apply to sentences or longer texts. As in multiple-instance learning, every sentence of
a clean text is clean and the top-scoring sentence of a toxic text is toxic. Training alternates
between selecting those sentences and fitting the SVM (Andrews, Tsochantaridis and Hofmann, 2002).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    inline,
    octet_length,
    when,
    xxhash64,
)

from invoicemill.llm import arrays, tasks
from invoicemill.llm.jitter import Jitter
from invoicemill.llm.string_kernel import SubsequenceKernel
from invoicemill.llm.training import Calibration, sample_labelled_documents

# Sentences with more words than this are split into several.
SENTENCE_WORDS = 24
_MIN_SPACED_LETTERS = 3
_LANDMARK_BYTES = 64
_CANDIDATES_PER_LANDMARK = 32
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True, eq=False)
class Sentences:
    """A batch of texts as per-sentence word sets, stored in `members` as indices into `words`.

    `bounds` holds each sentence's offset into `members`, and `offsets` each text's offset into the
    sentences. Every text has at least one sentence, which may contain only the empty string.
    """

    words: pa.Array
    members: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Tokenise texts into lowercase, letter-only words, so `I.d1.i-o.t` becomes `idiot`."""
        lines = pc.replace_substring(texts.cast(pa.string()), "\n", ". ")
        tokens, offsets = arrays.split_words(
            pc.binary_join_element_wise(lines, ".", "")
        )
        tokens = tokens.dictionary_encode()
        token_idx = tokens.indices.to_numpy()
        is_end = np.asarray(pc.match_substring_regex(tokens.dictionary, r"[.!?。]$"))[
            token_idx
        ]
        is_start = (
            arrays.get_positions_in_runs(np.roll(is_end, 1)) % SENTENCE_WORDS == 0
        )
        sentence_idx = np.cumsum(is_start) - 1
        words = _normalize_letters(tokens.dictionary).dictionary_encode()
        words, word_idx = words.dictionary, words.indices.to_numpy()[token_idx]
        spaced_words, spaced_starts = _find_spaced_out_words(words, word_idx)
        word_idx[spaced_starts] = len(words) + np.arange(len(spaced_words))
        pairs = np.sort(sentence_idx << 32 | word_idx)
        pairs = pairs[arrays.is_run_start(pairs)]
        bounds = np.append(np.flatnonzero(arrays.is_run_start(pairs >> 32)), len(pairs))
        offsets = np.append(sentence_idx[offsets[:-1]], len(bounds) - 1)
        return cls(
            pa.concat_arrays([words, spaced_words]), pairs & 0xFFFFFFFF, bounds, offsets
        )


@dataclass(frozen=True, eq=False)
class KernelSvm:
    """A support vector machine with one coefficient per landmark and a bias term."""

    kernel: SubsequenceKernel
    coefficients: np.ndarray
    bias: float
    jitter: Jitter = Jitter()

    def word_values(self, words: pa.Array) -> np.ndarray:
        """Return each word's margin contribution: the max over its original and jittered forms."""
        values = self._as_written(words)
        indices, jittered = self.jitter.apply(words)
        values[indices] = np.maximum(values[indices], self._as_written(jittered))
        return values

    def _as_written(self, words: pa.Array) -> np.ndarray:
        values = (
            np.einsum("ij,j", x, self.coefficients) for x in self.kernel.blocks(words)
        )
        return np.concatenate([np.empty(0), *values])

    def worst(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the margin and index of each text's most toxic sentence."""
        values = self.word_values(sentences.words)[sentences.members]
        margins = np.add.reduceat(values, sentences.bounds[:-1]) + self.bias
        max_margins = np.maximum.reduceat(margins, sentences.offsets[:-1])
        max_idx = np.flatnonzero(
            margins == np.repeat(max_margins, np.diff(sentences.offsets))
        )
        return max_margins, max_idx[np.searchsorted(max_idx, sentences.offsets[:-1])]


@dataclass(frozen=True, eq=False)
class ToxicityClassifier:
    """An SVM with a calibration curve that maps a text's maximum margin to a probability."""

    machine: KernelSvm
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        documents_per_label: int = 2_500,
        landmarks: int = 256,
        degree: int = 2,
        cost: float = 10.0,
        passes: int = 4,
    ) -> "ToxicityClassifier":
        """Train on `labels` (`doc_id`, `label`), where 1 is toxic and 0 is clean.

        Samples up to `documents_per_label` per class; each pass collects one sentence per document.
        Half of the `landmarks` are words indicative of toxic texts, and the rest are hard negatives
        from clean texts. With no labels, every score is 0.5.
        """
        with tasks.scratch_steps(documents.sparkSession):
            sample = sample_labelled_documents(documents, labels, documents_per_label)
            landmark_words = _select_toxic_words(sample, landmarks // 2)
            jitter = _build_unambiguous_jitter(sample, landmark_words)
            machine = KernelSvm(
                SubsequenceKernel(landmark_words, degree),
                np.ones(len(landmark_words)),
                0.0,
            )
            examples = {(1, (word,)) for word in landmark_words}
            for _ in range(passes):
                top_sentences = _collect_most_toxic_sentences(
                    sample, machine
                ).to_pydict()
                examples |= set(
                    zip(
                        top_sentences["label"],
                        map(tuple, map(sorted, top_sentences["words"])),
                    )
                )
                negatives = [words for label, words in examples if label == 0]
                landmark_words = landmark_words + _find_hard_negative_words(
                    machine, negatives, landmarks // 2 // passes
                )
                machine = _train_svm(
                    SubsequenceKernel(landmark_words, degree), sorted(examples), cost
                )
            machine = replace(machine, jitter=jitter)
            top_sentences = _collect_most_toxic_sentences(sample, machine).select(
                ["margin", "label", "weight"]
            )
        return cls(
            machine,
            Calibration.fit(*(column.to_numpy() for column in top_sentences.columns)),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that each text is toxic.

        Null or empty text gets the same score as text with no words similar to a landmark.
        """
        machine = self.machine
        calibration = self.calibration

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                calibration.probability(machine.worst(Sentences.of(texts))[0])
            )

        score = tasks.map_text_batches(
            tasks.to_valid_utf8(), predict_proba, "double", _BATCH_BYTES
        )
        return documents.withColumn("score", score)

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        scored = self.score(tasks.pack_rows(documents, text="text"))
        return tasks.unpack_rows(scored.where(col("score") < threshold))


def _normalize_letters(words: pa.Array) -> pa.Array:
    words = pc.utf8_lower(pc.ascii_rtrim(words, ".,"))
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    letters = pc.replace_substring_regex(words.filter(is_non_alpha), r"\PL+", "")
    return pc.replace_with_mask(words, is_non_alpha, letters)


def _find_spaced_out_words(
    words: pa.Array, tokens: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words spelled by runs of single-letter tokens, and each run's start position."""
    is_letter = (pc.utf8_length(words).to_numpy() == 1)[tokens]
    starts, lengths = arrays.find_runs(arrays.is_run_start(is_letter))
    is_spaced_word = is_letter[starts] & (lengths >= _MIN_SPACED_LETTERS)
    starts = starts[is_spaced_word]
    lengths = lengths[is_spaced_word]
    letters = words.take(tokens[arrays.concat_ranges(starts, lengths)])
    return (
        pc.binary_join(
            arrays.as_list_array(letters, arrays.lengths_to_offsets(lengths)), ""
        ),
        starts,
    )


def _select_toxic_words(sample: DataFrame, limit: int) -> list[str]:
    """Greedily select words that cover the toxic texts and rarely occur in clean ones.

    A text's weight is halved for each selected word it contains. A word whose evidence could be due
    to chance qualifies only through texts that no selected word covers yet.
    """
    candidates = _find_candidate_words(sample, limit * _CANDIDATES_PER_LANDMARK)
    texts = candidates["texts"].combine_chunks()
    evidence = candidates["evidence"].to_numpy()
    word_idx = arrays.get_parent_indices(arrays.list_lengths(texts))
    distinct_texts, text_idx = np.unique(
        texts.flatten().to_numpy(), return_inverse=True
    )
    confidence = evidence / arrays.list_lengths(texts)
    is_significant = evidence > _estimate_chance_evidence(sample)
    weights = np.ones(len(distinct_texts))
    selected = []
    for _ in range(min(limit, len(candidates))):
        adds_coverage = confidence * np.bincount(
            word_idx, weights[text_idx] == 1
        ) >= min(1, len(distinct_texts) / 100)
        gains = (
            (is_significant | adds_coverage)
            * confidence
            * np.bincount(word_idx, weights[text_idx])
        )
        best = int(gains.argmax())
        if not gains[best]:
            break
        selected.append(candidates["word"][best].as_py())
        confidence[best] = 0
        weights[text_idx[word_idx == best]] /= 2
    return selected


def _estimate_chance_evidence(sample: DataFrame) -> float:
    """Estimate the most toxic texts a benign word could occur in by chance, with no clean ones."""
    size = octet_length("text")
    label = col("label")
    totals = sample.agg(
        F.sum(size * label), F.sum(size), F.sum(label), count("*")
    ).first()
    toxic_bytes, total_bytes, toxic_count, total_count = (
        total or 0 for total in totals
    )
    toxic_fraction = max(
        (toxic_bytes + 1) / (total_bytes + 2), (toxic_count + 1) / (total_count + 2)
    )
    return math.log(total_bytes + 1) / -math.log(toxic_fraction)


def _find_candidate_words(sample: DataFrame, limit: int) -> pa.Table:
    """Return the top toxic word candidates, with their toxic `texts` and `evidence` score.

    Evidence counts distinct sentences, so rare words in a heavily duplicated toxic text rank low.
    """
    word_contexts = tasks.map_text_batches(
        sample.text, _extract_word_contexts, "array<struct<word:string,sentence:long>>"
    )
    is_toxic = col("label") == 1
    clean_count = col("clean")
    context_count = F.size("sentences")
    evidence = context_count * context_count / (context_count + 10 * clean_count + 1)
    return (
        sample.select(xxhash64("text").alias("text"), "label", inline(word_contexts))
        .where(octet_length("word").between(1, _LANDMARK_BYTES))
        .groupBy("word")
        .agg(
            collect_set(when(is_toxic, col("text"))).alias("texts"),
            collect_set(when(is_toxic, col("sentence"))).alias("sentences"),
            count_if(~is_toxic).alias("clean"),
        )
        .where(context_count > 3 * clean_count)
        .orderBy(desc(evidence), "word")
        .limit(limit)
        .select("word", "texts", evidence.alias("evidence"))
        .toArrow()
    )


def _extract_word_contexts(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words, each with a hash of the first sentence containing it."""
    sentences = Sentences.of(texts)
    word_hashes = pd.util.hash_array(
        sentences.words.to_numpy(zero_copy_only=False), categorize=False
    )
    sentence_hashes = np.add.reduceat(
        word_hashes[sentences.members], sentences.bounds[:-1]
    ).view(np.int64)
    text_idx = arrays.get_parent_indices(np.diff(sentences.bounds[sentences.offsets]))
    _, first_idx = np.unique(text_idx << 32 | sentences.members, return_index=True)
    contexts = arrays.as_struct_array(
        word=sentences.words.take(sentences.members[first_idx]),
        sentence=np.repeat(sentence_hashes, np.diff(sentences.bounds))[first_idx],
    )
    return arrays.as_list_array(
        contexts, np.searchsorted(text_idx[first_idx], np.arange(len(texts) + 1))
    )


def _build_unambiguous_jitter(sample: DataFrame, toxic_words: list[str]) -> Jitter:
    """Build a `Jitter` for the toxic words, excluding gap patterns that match clean-text words."""
    jitter = Jitter.within(toxic_words)

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.bounded_batches(batches, "text", _BATCH_BYTES):
            words = Sentences.of(batch["text"]).words
            yield pa.record_batch({"word": words.take(jitter.apply(words)[0])})

    clean_matches = (
        sample.where(col("label") == 0)
        .select("text")
        .mapInArrow(find_matches, "word string")
    )
    return jitter.sparing(row.word for row in clean_matches.distinct().collect())


def _collect_most_toxic_sentences(sample: DataFrame, machine: KernelSvm) -> pa.Table:
    """Collect each document's label, weight, and most toxic sentence (`margin` and `words`)."""
    schema = "margin double, words array<string>"
    most_toxic = tasks.map_text_batches(
        sample.text, partial(_find_most_toxic_sentences, machine), schema, _BATCH_BYTES
    )
    scored = sample.select("doc_id", "label", "weight", most_toxic.alias("worst"))
    scored = scored.groupBy("doc_id", "label", "weight").agg(
        F.max("worst").alias("worst")
    )
    return (
        scored.select("doc_id", "label", "weight", "worst.*")
        .toArrow()
        .sort_by("doc_id")
    )


def _find_most_toxic_sentences(machine: KernelSvm, texts: pa.Array) -> pa.Array:
    sentences = Sentences.of(texts)
    margin, sentence_idx = machine.worst(sentences)
    lengths = np.diff(sentences.bounds)[sentence_idx]
    word_idx = sentences.members[
        arrays.concat_ranges(sentences.bounds[sentence_idx], lengths)
    ]
    words = sentences.words.take(word_idx)
    return arrays.as_struct_array(
        margin=margin,
        words=arrays.as_list_array(words, arrays.lengths_to_offsets(lengths)),
    )


def _find_hard_negative_words(
    machine: KernelSvm, negatives: list[tuple[str, ...]], limit: int
) -> list[str]:
    """Return the non-landmark words that contribute most to the margins of clean sentences."""
    words = {
        word
        for sentence in negatives
        for word in sentence
        if len(word) <= _LANDMARK_BYTES
    }
    words = sorted(words - set(machine.kernel.landmarks))
    values = machine.word_values(pa.array(words, pa.string()))
    return [
        words[i] for i in np.argsort(-values, kind="stable")[:limit] if values[i] > 0
    ]


def _train_svm(
    kernel: SubsequenceKernel, examples: list[tuple[int, tuple]], cost: float
) -> KernelSvm:
    """Fit the SVM to labelled sentences using Newton's method on the squared hinge loss."""
    sentences = pa.array([words for _, words in examples], pa.list_(pa.string()))
    kernel_sums = [np.empty((0, len(kernel.landmarks)))]
    for part in arrays.bounded_slices(arrays.list_lengths(sentences), 1 << 13):
        starts = arrays.lengths_to_offsets(arrays.list_lengths(sentences[part]))[:-1]
        kernel_sums.append(
            np.add.reduceat(kernel.matrix(sentences[part].flatten()), starts)
        )
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(kernel.landmarks).astype(float)
    )
    nystroem = eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
        eigenvalues[eigenvalues > 1e-5]
    )
    signs = np.array([2.0 * label - 1 for label, _ in examples])
    features = np.column_stack(
        [np.concatenate(kernel_sums) @ nystroem, np.ones(len(signs))]
    )
    features *= signs[:, None]

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.sum(
            np.maximum(1 - features @ weights, 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        support = features[features @ weights < 1]
        newton_weights = np.linalg.solve(
            support.T @ support + np.eye(len(weights)) / cost, support.sum(0)
        )
        if np.allclose(newton_weights, weights, atol=1e-6):
            break
        weights = min(
            (weights + (newton_weights - weights) / 2**n for n in range(8)), key=loss
        )
    return KernelSvm(kernel, nystroem @ weights[:-1], float(weights[-1]))
