"""Compression-based quality classifier: good text compresses better with a good-text dictionary."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, octet_length, pmod, xxhash64

from invoicemill.llm import tasks
from invoicemill.llm.arrays import byte_lengths
from invoicemill.llm.training import Calibration, sample_labelled_documents

# Compress in chunks, because a long text soon matches against itself instead of the dictionary.
CHUNK_BYTES = 1_024
COMPRESSION_LEVEL = 3
_MIN_TRAINING_CHUNKS = 16
_MIN_TRAINING_BYTES = 4_096
_CALIBRATION_FOLDS = 3
_PRIOR_BYTES = 128


@dataclass(frozen=True)
class CompressionDictionaries:
    """Two zstandard dictionaries, one trained on bad text and one on good text."""

    bad: bytes
    good: bytes

    def savings(self, texts: pa.Array) -> pa.Array:
        """Return the bytes saved on each text by the good dictionary relative to the bad one."""
        compress_bad = _build_compressor(self.bad).compress
        compress_good = _build_compressor(self.good).compress
        savings = [
            sum(
                len(compress_bad(chunk)) - len(compress_good(chunk))
                for chunk in _split_into_chunks(text)
            )
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(savings, pa.int64())


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: the dictionaries, the mean savings per byte and a probability calibration."""

    dictionaries: CompressionDictionaries
    usual_rate: float
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        documents_per_label: int = 4_000,
        chunks_per_label: int = 4_000,
        dictionary_bytes: int = 64 << 10,
    ) -> "QualityClassifier":
        """Fit the classifier on `labels` (`doc_id`, `label`), where 1 is good and 0 is bad.

        Samples at most `documents_per_label` per label. Two thirds of the sample supply up to
        `chunks_per_label` distinct chunks per dictionary, from anywhere in the texts. The other
        third shares no text with them and calibrates the score. Without labels every score is 0.5.
        """
        with tasks.scratch_steps(documents.sparkSession):
            sample = sample_labelled_documents(documents, labels, documents_per_label)
            is_calibration = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
            bad_chunks, good_chunks = (
                _sample_chunks(
                    sample.filter(~is_calibration & (sample.label == label)),
                    chunks_per_label,
                )
                for label in (0, 1)
            )
            dictionaries = CompressionDictionaries(
                *(
                    _train_dictionary(x, dictionary_bytes)
                    for x in (bad_chunks, good_chunks)
                )
            )
            savings_col = tasks.map_text_batches(
                sample.text, dictionaries.savings, "long"
            )
            size_col = octet_length("text")
            calibration_df = sample.filter(is_calibration).select(
                savings_col, size_col, "label", "weight"
            )
            savings, sizes, true_labels, weights = np.reshape(
                sorted(calibration_df.collect()), (-1, 4)
            ).T
        mean_rate = float(weights @ savings / max(weights @ sizes, 1))
        rates = _smoothed_savings_rates(savings, sizes, mean_rate)
        return cls(
            dictionaries, mean_rate, Calibration.fit(rates, true_labels, weights)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that the full text is good.

        Null or empty text provides no evidence and is scored at the sample's mean savings rate.
        """
        dictionaries = self.dictionaries
        mean_rate = self.usual_rate
        calibration = self.calibration

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            rates = _smoothed_savings_rates(
                dictionaries.savings(texts).to_numpy(), byte_lengths(texts), mean_rate
            )
            return pa.array(calibration.probability(rates))

        score_col = tasks.map_text_batches(
            tasks.text_or_empty(), predict_probabilities, "double"
        )
        return documents.withColumn("score", score_col)


def _smoothed_savings_rates(
    savings: np.ndarray, sizes: np.ndarray, mean_rate: float
) -> np.ndarray:
    """Return savings per byte, smoothed towards `mean_rate` because short texts are noisy."""
    return (savings + mean_rate * _PRIOR_BYTES) / (sizes + _PRIOR_BYTES)


def _split_into_chunks(text: bytes) -> list[bytes]:
    """Split the full text into chunks of roughly equal size."""
    num_chunks = -(-len(text) // CHUNK_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _sample_chunks(sample: DataFrame, limit: int) -> list[bytes]:
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_split_into_chunks, texts.cast(pa.binary()).to_pylist()),
            pa.list_(pa.binary()),
        )

    chunks = sample.select(
        explode(
            tasks.map_text_batches(sample.text, split_texts, "array<binary>")
        ).alias("c")
    )
    return [
        bytes(row.c)
        for row in chunks.distinct().orderBy(xxhash64("c"), "c").take(limit)
    ]


def _train_dictionary(chunks: list[bytes], size: int) -> bytes:
    """Train a dictionary on the chunks, or use their raw content if there is too little data."""
    content = b"".join(chunks)
    if len(chunks) < _MIN_TRAINING_CHUNKS or len(content) < _MIN_TRAINING_BYTES:
        return content
    size = min(size, len(content) // 8)
    return zstandard.train_dictionary(
        size, chunks, k=200, d=6, dict_id=1, level=COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_dict_id=False, write_content_size=False
    )
