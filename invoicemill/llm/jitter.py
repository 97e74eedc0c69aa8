"""Kernel jittering (DeCoste and Schölkopf, 2002) to detect insults with an inserted letter.

One inserted letter cuts a short word's string kernel similarity by more than half, and a margin
wide enough to allow for that would cause false positives. Instead, a word that differs from an
insult by one interior insertion is also scored with that letter removed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Shorter words are within one edit of too many other words.
MIN_LETTERS = 4


@dataclass(frozen=True)
class Jitter:
    """Ignores one inserted letter at the positions in `gaps`, given as (prefix, suffix) pairs."""

    gaps: frozenset[tuple[str, str]] = frozenset()

    @classmethod
    def within(cls, insults: Iterable[str]) -> "Jitter":
        """Build from every interior split of `insults`, which must contain only letters."""
        words = (word for word in insults if len(word) >= MIN_LETTERS)
        return cls(
            frozenset(
                (word[:i], word[i:]) for word in words for i in range(1, len(word))
            )
        )

    def sparing(self, allowlist: Iterable[str]) -> "Jitter":
        """Return a copy without the gaps where an insertion could spell a word in `allowlist`."""
        return Jitter(self.gaps.difference(*map(_iter_deletion_splits, allowlist)))

    def apply(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of matching words, and those words without the inserted letter."""
        if not self.gaps:
            return np.empty(0, np.int64), words[:0]
        pattern = "|".join(f"{prefix}.{suffix}" for prefix, suffix in sorted(self.gaps))
        indices = np.flatnonzero(
            np.asarray(pc.match_substring_regex(words, f"^(?:{pattern})$"))
        )
        matched_gaps = (
            self.gaps.intersection(_iter_deletion_splits(x))
            for x in words.take(indices).to_pylist()
        )
        return indices, pa.array(
            ["".join(min(gaps)) for gaps in matched_gaps], pa.string()
        )


def _iter_deletion_splits(word: str) -> Iterator[tuple[str, str]]:
    return ((word[:i], word[i + 1 :]) for i in range(1, len(word) - 1))
