"""Find all pairs of 64-bit fingerprints within a Hamming distance, using a pivot table.

A fingerprint's coordinates are its distances to reference fingerprints, the pivots. By the triangle
inequality, the largest coordinate difference is a lower bound on the distance between two
fingerprints, so pairs that exceed the threshold are pruned without a direct comparison. The
remaining candidates are verified with the exact Hamming distance.

Pivots also partition the work. Some have only two adjacent bits set; the distance to such a pivot,
minus the distance to zero, depends only on those bits. These differences are grouped into bands,
and each differing bit affects one band. Close fingerprints therefore match in all but a few bands,
and share a cell (a hash bucket) for at least one combination of bands.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_count, col, explode, lit, xxhash64

from invoicemill.llm import arrays

_BAND_PIVOTS = (
    (np.uint64(0b11) << np.arange(0, 64, 2, dtype=np.uint64)).view(np.int64).tolist()
)
_PAIRS_PER_BATCH = 1 << 15


def build_similarity_edges(
    nodes: DataFrame, max_distance: int, pivots: int = 32, bands_per_cell: int = 2
) -> DataFrame:
    """Return edges (`node`, `link`) with the same connected components as the close-pair graph.

    `nodes` holds distinct fingerprints in the column `node`. Each task reduces the close pairs
    it finds to one edge per fingerprint. `pivots` and `bands_per_cell` only affect performance:
    more bands give smaller cells and more rows, and suit corpora of over 10 billion documents.
    """
    num_bands = max_distance + bands_per_cell
    if max_distance < 0 or num_bands > len(_BAND_PIVOTS):
        raise ValueError(
            f"max_distance must lie from 0 to {len(_BAND_PIVOTS) - bands_per_cell}"
        )
    node = col("node")
    differences = [
        bit_count(node.bitwiseXOR(p)) - bit_count(node) for p in _BAND_PIVOTS
    ]
    band_hashes = array(
        *(xxhash64(*differences[band::num_bands]) for band in range(num_bands))
    )
    cell_keys = [
        xxhash64(lit(index), *(col("bands")[band] for band in combination))
        for index, combination in enumerate(
            combinations(range(num_bands), bands_per_cell)
        )
    ]
    return (
        nodes.select("node", band_hashes.alias("bands"))
        .select(explode(array(*cell_keys)).alias("cell"), "node")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_build_cell_edges, max_distance, pivots), "node long, link long"
        )
    )


def find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int, pivots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs within `max_distance` in each cell, in batches of bounded size.

    The pivot table is sorted so that rows with the same coordinate prefix form a group. At each
    pivot, only group pairs whose coordinates all differ by at most `max_distance` are expanded.
    Distant pairs are therefore pruned in bulk and never materialised.
    """
    fingerprints = fingerprints.view(np.uint64)
    pivot_values = arrays.hash_splitmix64(np.arange(1, pivots + 1))
    pivot_distances = np.array(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivot_values]
    )
    order = np.lexsort([*pivot_distances[::-1], cells])
    group_ids = np.cumsum(arrays.is_run_start(cells[order])) - 1
    stack = [(0, np.arange(group_ids[-1] + 1), np.arange(group_ids[-1] + 1))]
    # Group keys for each pivot, encoded as 128 * parent group id + coordinate.
    levels = []
    for coordinates in pivot_distances:
        keys = group_ids * 128 + coordinates[order]
        is_group_start = arrays.is_run_start(keys)
        levels.append(keys[is_group_start])
        group_ids = np.cumsum(is_group_start) - 1
    levels.append(group_ids * 128)
    while stack:
        depth, left, right = stack.pop()
        if depth == len(levels):
            left, right = order[left], order[right]
            distance = np.bitwise_count(fingerprints[left] ^ fingerprints[right])
            is_close = (distance <= max_distance) & (left != right)
            yield left[is_close], right[is_close]
            continue
        left, right = _refine_group_pairs(levels[depth], left, right, max_distance)
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            chunk = slice(start, start + _PAIRS_PER_BATCH)
            stack.append((depth + 1, left[chunk], right[chunk]))


def _refine_group_pairs(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand group pairs into subgroup pairs whose next coordinates are within `max_distance`."""
    starts = np.searchsorted(keys, left * 128)
    ends = np.searchsorted(keys, (left + 1) * 128)
    left = arrays.concat_ranges(starts, ends - starts)
    right = np.repeat(right, ends - starts)
    target_keys = right * 128 + keys[left] % 128
    starts = np.maximum(np.searchsorted(keys, target_keys - max_distance), left)
    counts = np.maximum(
        np.searchsorted(keys, target_keys + max_distance, "right") - starts, 0
    )
    return np.repeat(left, counts), arrays.concat_ranges(starts, counts)


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by cell so that no cell is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["node"].to_numpy()]]
        )
        if buffer.size and (
            last_cell_start := np.searchsorted(buffer[0], buffer[0, -1])
        ):
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer


def _build_cell_edges(
    max_distance: int, pivots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, nodes in _rebatch_by_cell(batches):
        roots = np.arange(len(nodes))
        for left, right in find_close_pairs(cells, nodes, max_distance, pivots):
            roots = _union_sets(roots, left, right)
        is_linked = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            {"node": nodes[is_linked], "link": nodes[roots[is_linked]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). The root of a set is its smallest member."""
    while np.any(roots[left] != roots[right]):
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots
