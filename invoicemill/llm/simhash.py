"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64

from invoicemill.functions import ColumnOrName
from invoicemill.llm import arrays, tasks
from invoicemill.llm.pivot_table import build_similarity_edges
from invoicemill.operators.components import connected_components
from invoicemill.operators.skew import salted_join
from invoicemill.session import write_scratch_table

SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in over half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is `shingle_words` words
    joined by spaces, or all words if there are fewer. Null text or text without words returns 0.
    """
    return tasks.map_text_batches(
        tasks.text_or_empty(text), partial(_compute_fingerprints, shingle_words), "long"
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and near-duplicate group as `component_id`.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    `component_id` is the group's smallest `doc_id`, or null if all its ids are null. Texts without
    words are grouped like any other.
    """
    return _assign_groups(documents, shingle_words, max_distance).drop("key", "first")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    representatives = _assign_groups(documents, shingle_words, max_distance).filter(
        col("key") == col("first")
    )
    matched_rows = tasks.pack_rows(documents, key=_document_sort_key()).join(
        representatives, "key", "left_semi"
    )
    return tasks.unpack_rows(matched_rows.dropDuplicates(["key"]))


def _document_sort_key() -> Column:
    """Build a key that identifies documents and sorts them by deduplication priority."""
    content_hash = xxhash64(tasks.text_or_empty()).alias("content")
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", content_hash)


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, fingerprint and group, with the group's minimum key as `first`."""

    def build() -> DataFrame:
        fingerprint = simhash("text", shingle_words).alias("node")
        rows = write_scratch_table(
            documents.select(_document_sort_key().alias("key"), fingerprint)
        )
        # Deduplicate fingerprints so that any number of exact duplicates becomes one node.
        nodes = write_scratch_table(
            rows.groupBy("node").agg(F.min("key").alias("first"))
        )
        edges = write_scratch_table(
            build_similarity_edges(nodes.select("node"), max_distance)
        )
        components = write_scratch_table(
            connected_components(edges).join(nodes, "node")
        )
        min_keys = components.groupBy("component").agg(F.min("first").alias("first"))
        assignments = salted_join(
            components.drop("first"), min_keys, ["component"]
        ).drop("component")
        assignments = assignments.unionByName(
            nodes.join(components, "node", "left_anti")
        )
        return salted_join(rows, assignments, ["node"])

    return tasks.run_with_scratch_cleanup(documents.sparkSession, build).select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        "key",
        "first",
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    widths = np.minimum(np.diff(offsets), shingle_words)
    shingle_counts = np.where(widths > 0, np.diff(offsets) - widths + 1, 0)
    text_idx = arrays.get_parent_indices(shingle_counts)
    tokens = words.take(
        arrays.concat_ranges(
            arrays.concat_ranges(offsets[:-1], shingle_counts), widths[text_idx]
        )
    )
    shingles = pc.binary_join(
        arrays.as_list_array(tokens, arrays.lengths_to_offsets(widths[text_idx])), " "
    )
    shingles = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
    )
    fingerprint_bytes = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(
            text_idx * 256 + byte, minlength=len(texts) * 256
        ).reshape(-1, 256)
        fingerprint_bytes.append(
            np.packbits(
                2 * (byte_counts @ _BYTE_TO_BITS) > shingle_counts[:, None], axis=1
            )
        )
    return pa.array(np.hstack(fingerprint_bytes).view("<i8").ravel())
