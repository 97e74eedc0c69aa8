"""External-memory, column-wise suffix array construction for many short strings.

Implements the algorithm of Bauer, Cox and Rosone (2013), with the LCP extension of Cox,
Garofalo, Rosone and Sciortino (2016). Each iteration prepends one symbol to every string's suffix,
which adds one row per string to the collection's Burrows-Wheeler transform (BWT) and longest
common prefix (LCP) array. Both arrays are stored in files that are read and written sequentially,
so an iteration only keeps one block and a few numbers per string in memory.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

import numpy as np
from pyarrow import fs

from invoicemill.llm.arrays import lengths_to_offsets

BLOCK_ROWS = 1 << 17
_ALPHABET = np.arange(256, dtype=np.uint8)


def build_suffix_array(
    data: np.ndarray,
    offsets: np.ndarray,
    scratch_uri: str,
    block_rows: int = BLOCK_ROWS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array (as positions in `data`) and LCP array of one or more strings.

    Suffixes and common prefixes never cross string boundaries. Temporary files are written under
    `scratch_uri` and deleted before returning.
    """
    by_length = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[by_length]
    lengths = np.diff(offsets)[by_length]
    # Track each string's most recently inserted suffix and its preceding symbol, in row order.
    rows = string_ids = np.empty(0, np.int64)
    symbols = np.empty(0, np.uint8)
    symbol_counts = np.zeros(len(_ALPHABET), np.int64)
    with closing(
        _BwtLcpStore(scratch_uri, np.min_scalar_type(lengths[0] + 1), block_rows)
    ) as store:
        for column in range(lengths[0], -1, -1):
            # Each string's empty suffix is inserted first. These sort first, in insertion order.
            new_ids = np.arange(len(string_ids), np.count_nonzero(lengths >= column))
            bucket_starts = (
                len(string_ids) + len(new_ids) + lengths_to_offsets(symbol_counts)[:-1]
            )
            lcp_rows, lcp_values, is_new = _compute_next_lcps(
                store, rows, bucket_starts
            )
            rows = np.concatenate([new_ids, lcp_rows[is_new]])
            string_ids = np.concatenate(
                [new_ids, string_ids[np.argsort(symbols, kind="stable")]]
            )
            symbols = (
                data[starts[string_ids] + column - 1]
                if column
                else np.zeros_like(rows, "u1")
            )
            symbol_counts += np.bincount(symbols, minlength=len(_ALPHABET))
            store.insert(rows, symbols, lcp_rows, lcp_values)
        bwt, lcp = map(np.concatenate, zip(*store.blocks()))
    return (
        _recover_suffix_positions(bwt, rows, starts, lengths)[len(starts) :],
        lcp[len(starts) :],
    )


class _BwtLcpStore:
    """Stores the partial BWT and LCP array as two files in a dedicated temporary directory."""

    def __init__(self, parent_uri: str, lcp_type: np.dtype, block_rows: int) -> None:
        uri = quote(parent_uri.replace("s3a://", "s3://", 1), safe=":/@")
        self._system, path = fs.FileSystem.from_uri(uri)
        self._folder = f"{path}/{uuid.uuid4().hex}"
        self._system.create_dir(self._folder)
        self._block_rows = block_rows
        self._size = 0
        self.lcp_type = lcp_type
        for file_path in self._names(0):
            self._system.open_output_stream(file_path).close()

    def close(self) -> None:
        self._system.delete_dir(self._folder)

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `(bwt, lcp)` blocks in row order."""
        with self._reader() as read:
            for start in range(0, self._size, self._block_rows):
                yield read(min(self._block_rows, self._size - start))

    def insert(
        self,
        rows: np.ndarray,
        symbols: np.ndarray,
        lcp_rows: np.ndarray,
        lcp_values: np.ndarray,
    ) -> None:
        """Rewrite both files, inserting `symbols` at `rows` and updating the LCP at `lcp_rows`."""
        new_size = self._size + len(rows)
        bwt_file, lcp_file = map(self._system.open_output_stream, self._names(new_size))
        with bwt_file, lcp_file, self._reader() as read:
            for start in range(0, new_size, self._block_rows):
                end = min(new_size, start + self._block_rows)
                inserts, updates = (
                    slice(*np.searchsorted(x, [start, end])) for x in (rows, lcp_rows)
                )
                bwt, lcp = np.empty(end - start, np.uint8), np.zeros(
                    end - start, self.lcp_type
                )
                is_existing = np.ones(end - start, bool)
                is_existing[rows[inserts] - start] = False
                bwt[is_existing], lcp[is_existing] = read(np.count_nonzero(is_existing))
                bwt[rows[inserts] - start] = symbols[inserts]
                lcp[lcp_rows[updates] - start] = lcp_values[updates]
                bwt_file.write(bwt)
                lcp_file.write(lcp)
        for file_path in self._names(self._size):
            self._system.delete_file(file_path)
        self._size = new_size

    def _names(self, size: int) -> list[str]:
        return [f"{self._folder}/{size}.bwt", f"{self._folder}/{size}.lcp"]

    @contextmanager
    def _reader(self):
        bwt_file, lcp_file = map(
            self._system.open_input_stream, self._names(self._size)
        )
        with bwt_file, lcp_file:
            yield lambda num_rows: (
                np.frombuffer(bwt_file.read(num_rows), np.uint8),
                np.frombuffer(
                    lcp_file.read(num_rows * self.lcp_type.itemsize), self.lcp_type
                ),
            )


def _compute_next_lcps(
    store: _BwtLcpStore, latest_rows: np.ndarray, bucket_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the next iteration's LCP updates: sorted row indices, values and a new-row mask.

    By LF mapping, prepending c to the n-th row with BWT symbol c gives the n-th row from
    `bucket_starts[c]`. Its LCP is one plus the minimum LCP since the previous occurrence of c.
    Only new rows and their immediate successors need computing. The last row of each symbol is
    carried over between blocks, together with the minimum LCP of the rows in between.
    """
    next_rows, block_start = bucket_starts.copy(), 0
    bwt = np.empty(0, np.uint8)
    lcp = np.empty(0, store.lcp_type)
    is_latest = np.empty(0, bool)
    updates = [(latest_rows[:0], lcp, is_latest)]
    for block_bwt, block_lcp in store.blocks():
        num_carried = len(bwt)
        block_end = block_start + len(block_bwt)
        next_rows[bwt] -= 1
        bwt = np.concatenate([bwt, block_bwt])
        lcp = np.concatenate([lcp, block_lcp])
        is_latest = np.concatenate([is_latest, np.zeros(len(block_bwt), bool)])
        in_block = slice(*np.searchsorted(latest_rows, [block_start, block_end]))
        is_latest[latest_rows[in_block] + (num_carried - block_start)] = True

        by_symbol = np.argsort(bwt, kind="stable")
        bounds = np.append(np.searchsorted(bwt, _ALPHABET, sorter=by_symbol), len(bwt))
        is_new = is_latest.take(by_symbol)
        indices = np.flatnonzero(is_new | np.roll(is_new, 1))
        indices = indices[by_symbol[indices] >= num_carried]
        rows = by_symbol[indices]
        symbols = bwt[by_symbol[indices]]
        ranks = indices - bounds[symbols]
        range_starts = np.where(ranks > 0, by_symbol[indices - 1] + 1, rows)
        lcp_values = np.where(ranks > 0, _range_minima(lcp, range_starts, rows) + 1, 0)
        updates.append((next_rows[symbols] + ranks, lcp_values, is_new[indices]))

        next_rows += np.diff(bounds)
        last_rows = np.sort(by_symbol[bounds[1:][np.diff(bounds) > 0] - 1])
        lcp = np.minimum.reduceat(lcp, np.append(0, last_rows[:-1] + 1))
        bwt = bwt[last_rows]
        is_latest = is_latest[last_rows]
        block_start = block_end
    lcp_rows, lcp_values, is_new = map(np.concatenate, zip(*updates))
    order = np.argsort(lcp_rows, kind="stable")
    return lcp_rows[order], lcp_values[order], is_new[order]


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range `[first, last]`, using a sparse table."""
    level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
    table = np.empty((level.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    row_start = level * len(values)
    return np.minimum(
        table.take(row_start + first), table.take(row_start + last + 1 - (1 << level))
    )


def _recover_suffix_positions(
    bwt: np.ndarray,
    full_string_rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Recover each row's suffix position by traversing all strings backwards via LF mapping."""
    proper_suffix_rows = np.delete(
        np.arange(len(bwt), dtype=np.int32), full_string_rows
    )
    lf_map = np.zeros(len(bwt), np.int32)
    lf_map[proper_suffix_rows[np.argsort(bwt[proper_suffix_rows], kind="stable")]] = (
        np.arange(len(starts), len(bwt))
    )
    positions = np.zeros(len(bwt), np.int32)
    rows = np.arange(len(starts))
    ends = starts + lengths
    for length in range(1, lengths[0] + 1):
        rows = lf_map[rows[: np.count_nonzero(lengths >= length)]]
        positions[rows] = ends[: len(rows)] - length
    return positions
