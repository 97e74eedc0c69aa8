"""Exact substring deduplication with suffix arrays: remove spans seen in an earlier document.

A window is a substring of `min_bytes` bytes. The suffixes of a whole corpus cannot be sorted on one
machine, so windows are partitioned into many small collections that co-locate identical windows:

1. A window's anchor is the minimum hash of its half-length substrings, so identical windows have
   the same anchor. Windows whose anchor occurs in only one document cannot be duplicates.
2. The remaining windows are extracted as pieces: text segments whose windows share an anchor.
3. Pieces are partitioned into collections by anchor. To avoid skew, pieces with a hot anchor are
   first split into individual windows, which are partitioned by their full content.
4. Suffix and LCP arrays are built column by column for each collection (`collection_bwt`). A run
   of LCP values of at least `min_bytes` is one substring, kept only in its earliest document.

Hashes only determine partitioning; equality is always checked on the bytes. Identical pieces are
deduplicated to the earliest before and after each shuffle, so duplicates never grow a collection.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from invoicemill.llm import arrays, tasks
from invoicemill.llm.collection_bwt import build_suffix_array
from invoicemill.session import (
    write_scratch_table,
    get_shuffle_partitions,
    new_work_path,
)
from invoicemill.sources.files import qualify_path

PIECES_PER_COLLECTION = 60_000
COMMON_ANCHOR_PIECES = 10_000
_HOT_ANCHOR_THRESHOLD = 50
_TEXT_BYTES_PER_BUCKET = 8 << 20
_BATCH_BYTES = 4 << 20
_WINDOWS_PER_BATCH = 1 << 16
_MAX_RANK = 2**63 - 1

_SPAN_COLUMNS = ["rank", "key", "start", "end"]
_SPAN_SCHEMA = "rank long, key long, start long, end long"
_PIECE_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, piece binary"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {"spans": pa.list_(_SPAN_TYPE), "kept": pa.binary(), "mended": pa.binary()}
)


def with_duplicate_spans(
    documents: DataFrame, min_bytes: int = 50, spill_folder: str | None = None
) -> DataFrame:
    """Find substrings of at least `min_bytes` bytes that also occur under a smaller `doc_id`.

    Adds `spans`, the maximal duplicate ranges as (start, end) byte offsets into the UTF-8 text;
    `kept`, the remaining bytes; and `kept_text`, those bytes without partial characters left at
    span boundaries. Matches use the original text, and may overlap but not cross documents.

    All rows are returned. Null text is treated as empty. Duplicates within a document, or between
    rows with the same id, are kept; null ids sort last. Tasks write sequential spill files under
    `spill_folder`, which defaults to the session's shared folder and must be accessible to pyarrow.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be 16 or more")
    spark = documents.sparkSession
    folder = qualify_path(spark, spill_folder or new_work_path(spark, "suffixes"))
    rank = coalesce(col("doc_id").cast("long"), lit(_MAX_RANK))
    key = xxhash64(rank, tasks.text_or_empty())
    texts = documents.select(
        rank.alias("rank"), key.alias("key"), _text_to_binary("text").alias("text")
    )
    duplicate_spans = tasks.run_with_scratch_cleanup(
        spark, lambda: _find_duplicate_spans(texts, min_bytes, folder)
    )
    remove_spans_udf = arrow_udf(_remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))
    rows = (
        tasks.pack_rows(documents, rank=rank, key=key)
        .join(duplicate_spans, ["rank", "key"], "left")
        .withColumn("cut", remove_spans_udf(_text_to_binary("row.text"), "found"))
    )
    return tasks.unpack_rows(
        rows,
        spans="cut.spans",
        kept="cut.kept",
        kept_text=coalesce("cut.mended", "cut.kept").cast("string"),
    )


def remove_repeats(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Replace `text` with `kept_text` from `with_duplicate_spans`, preserving nulls."""
    rows = with_duplicate_spans(
        tasks.pack_rows(documents, doc_id="doc_id", text="text"), min_bytes
    )
    return tasks.unpack_rows(rows, text=when(isnotnull("text"), col("kept_text")))


def _text_to_binary(text: str) -> Column:
    return tasks.text_or_empty(text).cast("binary")


def _find_duplicate_spans(texts: DataFrame, width: int, folder: str) -> DataFrame:
    """Collect each affected document's duplicate spans, which may overlap, into `found`."""
    shared_anchors = write_scratch_table(_find_shared_anchors(texts, width))
    extracted = texts.join(shared_anchors, "key").mapInArrow(
        partial(_extract_pieces, width), _PIECE_SCHEMA
    )
    pieces = _split_hot_anchor_pieces(write_scratch_table(extracted), width)
    candidates = pieces.where(isnotnull("anchor"))
    num_collections = _choose_group_count(
        texts, candidates.count(), PIECES_PER_COLLECTION
    )

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in _search_collection(batches, width, folder):
            yield from spans.select(_SPAN_COLUMNS).to_batches()

    duplicate_spans = (
        candidates.withColumn(
            "collection", pmod("anchor", lit(num_collections)).cast("int")
        )
        .drop("anchor")
        .repartitionById(num_collections, "collection")
        .groupBy("collection")
        .applyInArrow(find_spans, _SPAN_SCHEMA)
    )
    return (
        duplicate_spans.unionByName(
            pieces.where(isnull("anchor")).select(*_SPAN_COLUMNS)
        )
        .groupBy("rank", "key")
        .agg(collect_list(struct("start", "end")).alias("found"))
    )


def _choose_group_count(rows: DataFrame, total: int, per_group: int) -> int:
    """Choose a group count that keeps groups small and uses all cores even on small inputs."""
    spark = rows.sparkSession
    parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(total / per_group))


def _find_shared_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's `anchors` that also occur in another, as their low 32 bits."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = _choose_group_count(texts, total_bytes, _TEXT_BYTES_PER_BUCKET)

    def bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.bounded_batches(batches, "text", _BATCH_BYTES):
            doc_idx, _, _, anchor = _compute_piece_bounds(
                *arrays.flatten_bytes(batch["text"]), width
            )
            key = batch["key"].to_numpy()[doc_idx]
            distinct_idx, shared_idx = _compare_anchor_occurrences(anchor, key)
            # Send one occurrence of each anchor to its hash bucket. To avoid skew, all occurrences
            # of an anchor already shared within this batch go to a bucket salted per batch.
            salt = batch["key"][0].as_py()
            bucket = (
                np.concatenate([anchor[distinct_idx], anchor[shared_idx] ^ salt])
                % num_buckets
            )
            order = np.argsort(
                bucket.astype(np.min_scalar_type(num_buckets)), kind="stable"
            )
            output_idx = np.concatenate([distinct_idx, shared_idx])[order]
            starts, sizes = arrays.find_runs(arrays.is_run_start(bucket[order]))
            payloads = [
                arrays.as_binary_array(x[output_idx], arrays.lengths_to_offsets(sizes))
                for x in (anchor, key)
            ]
            yield pa.record_batch(
                [bucket[order[starts]], *payloads], ["bucket", "anchors", "keys"]
            )

    def filter_shared_anchors(payloads: pa.Table) -> pa.Table:
        anchor, key = (
            arrays.flatten_bytes(payloads[name].combine_chunks())[0].view(np.int64)
            for name in ("anchors", "keys")
        )
        _, shared_idx = _compare_anchor_occurrences(anchor, key)
        return pa.table(
            {"key": key[shared_idx], "anchor": anchor[shared_idx].astype(np.int32)}
        )

    return (
        texts.select("key", "text")
        .mapInArrow(bucket_anchors, "bucket long, anchors binary, keys binary")
        .groupBy("bucket")
        .applyInArrow(filter_shared_anchors, "key long, anchor int")
        .groupBy("key")
        .agg(collect_list("anchor").alias("anchors"))
    )


def _compare_anchor_occurrences(
    anchor: np.ndarray, key: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct anchor, and all indices of anchors shared by multiple keys."""
    order = np.argsort(anchor)
    starts, sizes = arrays.find_runs(arrays.is_run_start(anchor[order]))
    keys = key[order]
    is_shared = np.minimum.reduceat(keys, starts) != np.maximum.reduceat(keys, starts)
    return order[starts], order[np.repeat(is_shared, sizes)]


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the anchor of every window in `data`, before the final hash mixing step."""
    ngram_bytes = width // 16 * 8
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    multipliers = arrays.hash_splitmix64(
        np.arange(1, ngram_bytes // 8 + 1)
    ) | np.uint64(1)
    count = len(data) - ngram_bytes + 1
    min_hashes = sum(
        words[8 * i : 8 * i + count] * multiplier
        for i, multiplier in enumerate(multipliers)
    )
    covered = 1
    ngrams_per_window = width - ngram_bytes + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _compute_piece_bounds(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, start offset in `data`, length and anchor of each piece.

    Each window is in exactly one piece. A piece has at most `width` windows, so they all overlap.
    """
    boundaries = np.sort(np.concatenate([offsets, offsets - width + 1]))
    chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for base in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
        anchor = _compute_anchors(
            data[base : base + _WINDOWS_PER_BATCH + width - 1], width
        )
        is_start = arrays.is_run_start(anchor)
        is_start[
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchor)]))]
            - base
        ] = True
        starts, window_counts = arrays.find_runs(is_start)
        split_counts = (window_counts - 1) // width
        is_start[
            np.repeat(starts, split_counts)
            + width * arrays.concat_ranges(1, split_counts)
        ] = True
        starts, window_counts = arrays.find_runs(is_start)
        chunks.append((base + starts, window_counts + width - 1, anchor[starts]))
    start, length, anchor = map(np.concatenate, zip(*chunks))
    doc_idx = np.searchsorted(offsets, start, "right") - 1
    in_bounds = start + length <= offsets[doc_idx + 1]
    anchor = arrays.hash_splitmix64(anchor[in_bounds]).view(np.int64)
    return doc_idx[in_bounds], start[in_bounds], length[in_bounds], anchor


def _extract_pieces(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the pieces whose anchors are shared between documents."""
    for batch in arrays.bounded_batches(batches, "text", _BATCH_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        pieces = _compute_piece_bounds(data, offsets, width)
        is_shared = pc.is_in(pieces[-1].astype(np.int32), batch["anchors"].flatten())
        doc_idx, start, length, anchor = (x[np.asarray(is_shared)] for x in pieces)
        chunks = [
            data[arrays.concat_ranges(start[part], length[part])]
            for part in arrays.bounded_slices(length, _WINDOWS_PER_BATCH)
        ]
        columns = {
            "rank": batch["rank"].take(doc_idx),
            "key": batch["key"].take(doc_idx),
            "start": start - offsets[doc_idx],
            "end": start - offsets[doc_idx] + length,
            "anchor": anchor,
            "piece": arrays.as_binary_array(
                np.concatenate([data[:0], *chunks]), arrays.lengths_to_offsets(length)
            ),
        }
        yield from _mark_duplicate_pieces(pa.table(columns))


def _split_duplicate_pieces(pieces: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split pieces into originals and duplicates of a piece from an earlier document."""
    encoded = pieces["piece"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    rank = pieces["rank"].to_numpy()
    min_rank = np.full(len(encoded.dictionary), _MAX_RANK)
    np.minimum.at(min_rank, codes, rank)
    is_duplicate = rank > min_rank[codes]
    return pieces.filter(~is_duplicate), pieces.filter(is_duplicate)


def _mark_duplicate_pieces(pieces: pa.Table) -> list[pa.RecordBatch]:
    """Null out `anchor` and `piece` on duplicate pieces, as all their windows are duplicates."""
    originals, duplicates = _split_duplicate_pieces(pieces)
    tables = [originals, duplicates.select(_SPAN_COLUMNS)]
    return pa.concat_tables(tables, promote_options="default").to_batches()


def _split_hot_anchor_pieces(pieces: DataFrame, width: int) -> DataFrame:
    """Detect hot anchors by sampling and explode their pieces into individual windows."""
    fraction = min(1.0, _HOT_ANCHOR_THRESHOLD / COMMON_ANCHOR_PIECES)
    hot_anchors = write_scratch_table(
        pieces.select("anchor")
        .sample(fraction, seed=0)
        .groupBy("anchor")
        .count()
        .where(isnotnull("anchor") & (col("count") >= fraction * COMMON_ANCHOR_PIECES))
        .select("anchor")
    )
    if hot_anchors.isEmpty():
        return pieces
    window = col("piece").substr(col("shift") + 1, lit(width))
    start = col("start") + col("shift")
    windows = (
        pieces.join(hot_anchors, "anchor", "left_semi")
        .withColumn("shift", explode(sequence(lit(0), F.length("piece") - width)))
        .select("rank", "key", start, start + width, xxhash64(window), window)
        .toDF(*_SPAN_COLUMNS, "anchor", "piece")
    )

    def mark_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.coalesce_batches(batches, 4 * PIECES_PER_COLLECTION):
            yield from _mark_duplicate_pieces(table)

    marked_windows = write_scratch_table(
        windows.mapInArrow(mark_duplicates, _PIECE_SCHEMA)
    )
    return pieces.join(hot_anchors, "anchor", "left_anti").unionByName(marked_windows)


def _search_collection(
    batches: Iterator[pa.RecordBatch], width: int, folder: str
) -> Iterator[pa.Table]:
    """Yield the duplicate spans among the pieces of one collection."""
    buffered = []
    for table in arrays.coalesce_batches(batches, 2 * PIECES_PER_COLLECTION):
        pieces, duplicates = _split_duplicate_pieces(
            pa.concat_tables([*buffered, table])
        )
        buffered = [pieces]
        yield duplicates
    pieces = _filter_candidate_pieces(pieces, width)
    if not len(pieces):
        return
    encoded = pieces["piece"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    ranks = np.empty(len(encoded.dictionary), np.int64)
    ranks[codes] = pieces["rank"].to_numpy()
    first, last = _find_duplicate_windows(encoded.dictionary, ranks, width, folder)
    start = pieces["start"].to_numpy()
    spans = [
        pieces["rank"],
        pieces["key"],
        start + first[codes],
        start + last[codes] + width,
    ]
    yield pa.table(spans, _SPAN_COLUMNS).filter(last[codes] >= 0)


def _filter_candidate_pieces(pieces: pa.Table, width: int) -> pa.Table:
    """Keep pieces that share an anchor with a different piece; only these can share a window."""
    encoded = pieces["piece"].combine_chunks().dictionary_encode()
    data, offsets = arrays.flatten_bytes(encoded.dictionary)
    anchor = _compute_anchors(data, width)[offsets[:-1]]
    codes = encoded.indices.to_numpy()
    return pieces.take(_compare_anchor_occurrences(anchor[codes], codes)[1])


def _find_duplicate_windows(
    pieces: pa.Array, ranks: np.ndarray, width: int, folder: str
) -> tuple[np.ndarray, np.ndarray]:
    """Find each piece's first and last window also seen at a smaller rank (last is -1 if none)."""
    data, offsets = arrays.flatten_bytes(pieces)
    suffixes, lcp = build_suffix_array(data, offsets, folder)
    matches_previous = lcp >= width
    in_run = matches_previous | np.roll(matches_previous, -1)
    starts, sizes = arrays.find_runs(~matches_previous[in_run])
    position = suffixes[in_run]
    piece_idx = arrays.get_parent_indices(np.diff(offsets))[position]
    is_duplicate = ranks[piece_idx] > np.repeat(
        np.minimum.reduceat(ranks[piece_idx], starts), sizes
    )
    piece_idx, window_offset = (
        piece_idx[is_duplicate],
        (position - offsets[piece_idx])[is_duplicate],
    )
    first = np.full(len(pieces), width)
    last = np.full(len(pieces), -1)
    np.minimum.at(first, piece_idx, window_offset)
    np.maximum.at(last, piece_idx, window_offset)
    return first, last


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Merge and remove the duplicate spans of each text."""
    for texts, spans in batches:
        offsets = arrays.lengths_to_offsets(arrays.list_lengths(spans))
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        for part in arrays.bounded_slices(arrays.byte_lengths(texts), _BATCH_BYTES):
            span_slices = map(slice, offsets[part], offsets[1:][part])
            results = [
                _remove_spans_from_text(t, starts[s], ends[s])
                for t, s in zip(texts[part].to_pylist(), span_slices)
            ]
            yield pa.array(results, _REMOVAL_RESULT_TYPE)


def _remove_spans_from_text(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
    """Return the merged spans, the remaining bytes, and their repaired UTF-8 (None if intact)."""
    if not len(starts):
        return [], text, None
    starts, ends = np.sort(starts), np.sort(ends)
    after_gap = np.append(True, starts[1:] > ends[:-1])
    starts, ends = starts[after_gap].tolist(), ends[np.roll(after_gap, -1)].tolist()
    parts = [text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])]
    remaining = b"".join(parts)
    repaired = "".join(part.decode(errors="ignore") for part in parts).encode()
    return (
        list(zip(starts, ends)),
        remaining,
        None if len(repaired) == len(remaining) else repaired,
    )
