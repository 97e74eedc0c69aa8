"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a few landmarks.

Similarity is based on shared three-byte subsequences, including start and end markers. Each
occurrence is weighted by `DECAY` per skipped byte, up to `MAX_SKIPPED` bytes, which makes the
kernel robust to inserted characters.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from invoicemill.llm import arrays

DECAY = 0.95
MAX_SKIPPED = 3
_BATCH_BYTES = 1 << 13


class SubsequenceKernel:
    """Normalised subsequence kernel, raised to `degree` to suppress weak similarities."""

    def __init__(self, landmarks: Sequence[str], degree: int) -> None:
        self.landmarks = list(landmarks)
        self._degree = degree
        landmark_idx, subsequence, weight = _subsequences(
            pa.array(self.landmarks, pa.string())
        )
        order = np.argsort(subsequence, kind="stable")
        self._starts, self._counts = arrays.find_runs(
            arrays.is_run_start(subsequence[order])
        )
        self._subsequences = pd.Index(subsequence[order][self._starts])
        self._owners = landmark_idx[order]
        self._weights = weight[order]

    def blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in blocks of rows."""
        num_landmarks = len(self.landmarks)
        for part in arrays.bounded_slices(arrays.byte_lengths(words) + 2, _BATCH_BYTES):
            word_idx, subsequence, weight = _subsequences(words[part])
            feature_idx = self._subsequences.get_indexer(subsequence)
            matched = np.flatnonzero(feature_idx >= 0)
            counts = self._counts[feature_idx[matched]]
            landmark_entries = arrays.concat_ranges(
                self._starts[feature_idx[matched]], counts
            )
            flat_idx = (
                np.repeat(word_idx[matched] * num_landmarks, counts)
                + self._owners[landmark_entries]
            )
            products = (
                np.repeat(weight[matched], counts) * self._weights[landmark_entries]
            )
            num_words = part.stop - part.start
            cosines = np.bincount(flat_idx, products, num_words * num_landmarks).astype(
                np.float32
            )
            kernel_values = cosines.copy()
            for _ in range(self._degree - 1):
                kernel_values *= cosines
            yield kernel_values.reshape(num_words, num_landmarks)

    def matrix(self, words: Sequence[str] | pa.Array) -> np.ndarray:
        """Return the full word-by-landmark kernel matrix."""
        empty = np.empty((0, len(self.landmarks)), np.float32)
        return np.concatenate([empty, *self.blocks(pa.array(words, pa.string()))])


def _subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalised feature vectors as (word index, subsequence, weight) arrays."""
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise("^", words, "$", "")
    )
    data, parent_idx = data.astype(np.int64), arrays.get_parent_indices(
        np.diff(offsets)
    )
    # Bit-pack each occurrence into one integer: word index, three bytes and skip count.
    occurrences = []
    for skipped in range(MAX_SKIPPED + 1):
        span = skipped + 2
        starts = np.flatnonzero(parent_idx[:-span] == parent_idx[span:])
        packed_ends = (
            parent_idx[starts] << 32
            | data[starts] << 24
            | data[starts + span] << 8
            | skipped
        )
        occurrences += [
            packed_ends | data[starts + middle] << 16 for middle in range(1, span)
        ]
    occurrences = np.sort(np.concatenate(occurrences))
    is_start = arrays.is_run_start(occurrences >> 8)
    decays = DECAY ** np.arange(MAX_SKIPPED + 1)
    weight = np.bincount(np.cumsum(is_start) - 1, decays[occurrences & 0xFF])
    entries = occurrences[is_start]
    word_idx = entries >> 32
    return (
        word_idx,
        entries >> 8 & 0xFFFFFF,
        weight / np.sqrt(np.bincount(word_idx, weight**2))[word_idx],
    )
