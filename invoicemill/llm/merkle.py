"""Merkle tree document fingerprints, for checking equality by root hash and locating edits.

The root's children are sections, whose children are paragraphs (a line plus any trailing blank
lines). A section ends at a blank line or before a heading (`#`). To split plain text as well,
content-defined chunking on paragraph digests adds further boundaries, so an insertion does not
shift the boundaries of other sections. Many texts are a single paragraph, so leaves are sentences.
"""

import re
import struct
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, max_by
from pyspark.sql.pandas.types import from_arrow_type

from invoicemill.functions import ColumnOrName
from invoicemill.llm.tasks import to_valid_utf8

MEAN_SECTION_PARAGRAPHS = 8
_DIGEST_BYTES = 16
_ROWS_PER_BATCH = 256
_PARAGRAPH = re.compile(
    r"(?=.)[^\n]*+\n?(?P<blank>(?:[ \t\r]*+\n)*+)(?=(?P<heading>#)?)", re.S
)
_SENTENCE = re.compile(r"(?=.)[^.!?]*+[.!?\s]*+", re.S)
# Sentence digest and length. Leaves are only unpacked when their paragraph differs.
_LEAF_FORMAT = f"<{_DIGEST_BYTES}sI"

_SPAN = {"start": pa.int64(), "end": pa.int64()}
_PARAGRAPHS = pa.list_(
    pa.struct({"digest": pa.binary(), **_SPAN, "leaves": pa.binary()})
)
_SECTION = pa.struct({"digest": pa.binary(), "paragraphs": _PARAGRAPHS})
_TREE = pa.struct({"root": pa.string(), "sections": pa.list_(_SECTION)})
_SPANS = pa.list_(pa.struct(_SPAN))
_COMPARISON = pa.struct(
    {"equal": pa.bool_(), "likeness": pa.float64(), "removed": _SPANS, "added": _SPANS}
)


def merkle_tree(text: ColumnOrName) -> Column:
    """Build the full text's Merkle tree: a hex `root` and `sections` containing `paragraphs`.

    Every node has a digest, and paragraphs have `start` and `end` offsets in code points. Null is
    treated as empty text, which has a root but no sections.
    """

    def build(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(map(_build_tree, batch), _TREE) for batch in _iter_batches(texts)]
        )

    return arrow_udf(build, from_arrow_type(_TREE))(to_valid_utf8(text))


def compare_trees(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Diff two Merkle trees without reading their texts. A null tree is treated as empty text.

    `equal` compares the roots. `removed` and `added` are the spans of sentences found only in
    `before` and only in `after`, respectively. Sentences are compared as multisets, so duplicates
    count but order does not. `likeness` is the fraction of both texts outside these spans (0 to 1).
    """

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = zip(_iter_batches(old_trees), _iter_batches(new_trees))
        return pa.concat_arrays(
            [pa.array(map(_compare, *pair), _COMPARISON) for pair in pairs]
        )

    return arrow_udf(compare, from_arrow_type(_COMPARISON))(before, after)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `tree`, as a corpus snapshot for later change detection."""
    return documents.select("doc_id", merkle_tree("text").alias("tree"))


def changed_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the similarity and edits of each id changed between `fingerprint_documents` snapshots.

    An id missing from one snapshot is treated as empty text there. Rows are deduplicated by id
    (including null), keeping the one with the greatest root hash.
    """
    old_df, new_df = (
        df.groupBy(F.struct("doc_id").alias("key")).agg(
            max_by("tree", "tree.root").alias(name)
        )
        for name, df in (("old", before), ("new", after))
    )
    old_root, new_root = (
        coalesce(f"{x}.root", lit(_build_tree("")["root"])) for x in ("old", "new")
    )
    return (
        old_df.join(new_df, "key", "full")
        .where(old_root != new_root)
        .select("key.doc_id", compare_trees("old", "new").alias("change"))
        .select("doc_id", "change.likeness", "change.removed", "change.added")
    )


def _iter_batches(values: pa.Array) -> Iterator[list]:
    for start in range(0, len(values), _ROWS_PER_BATCH):
        yield values[start : start + _ROWS_PER_BATCH].to_pylist()


def _digest(level_tag: bytes, content: bytes) -> bytes:
    return sha256(level_tag + content).digest()[:_DIGEST_BYTES]


def _parent_digest(level_tag: bytes, children: list[dict]) -> bytes:
    return _digest(level_tag, b"".join(child["digest"] for child in children))


def _build_paragraph_node(match: re.Match) -> dict:
    leaves = b"".join(
        struct.pack(_LEAF_FORMAT, _digest(b"l", sentence.encode()), len(sentence))
        for sentence in _SENTENCE.findall(match[0])
    )
    start, end = match.span()
    return {
        "digest": _digest(b"p", leaves),
        "start": start,
        "end": end,
        "leaves": leaves,
    }


def _build_tree(text: str) -> dict:
    sections, paragraphs = [], []
    for match in _PARAGRAPH.finditer(text):
        paragraphs.append(_build_paragraph_node(match))
        is_explicit_boundary = (
            match["blank"] or match["heading"] or match.end() == len(text)
        )
        if (
            is_explicit_boundary
            or paragraphs[-1]["digest"][0] % MEAN_SECTION_PARAGRAPHS == 0
        ):
            sections.append(
                {"digest": _parent_digest(b"s", paragraphs), "paragraphs": paragraphs}
            )
            paragraphs = []
    return {"root": _parent_digest(b"r", sections).hex(), "sections": sections}


def _iter_sentence_nodes(paragraph: dict) -> Iterator[dict]:
    start = paragraph["start"]
    for digest, length in struct.iter_unpack(_LEAF_FORMAT, paragraph["leaves"]):
        yield {"digest": digest, "start": start, "end": start + length}
        start += length


def _compare(before: dict | None, after: dict | None) -> dict:
    before = before or _build_tree("")
    after = after or _build_tree("")
    if before["root"] == after["root"]:
        return {"equal": True, "likeness": 1.0, "removed": [], "added": []}
    old, new = before["sections"], after["sections"]
    total_chars = sum(
        sections[-1]["paragraphs"][-1]["end"] for sections in (old, new) if sections
    )
    # Descend only into subtrees that differ.
    for get_children in (itemgetter("paragraphs"), _iter_sentence_nodes):
        old, new = (
            [
                child
                for node in _find_unmatched_nodes(left, right)
                for child in get_children(node)
            ]
            for left, right in ((old, new), (new, old))
        )
    removed = _nodes_to_spans(_find_unmatched_nodes(old, new))
    added = _nodes_to_spans(_find_unmatched_nodes(new, old))
    edited_chars = sum(span["end"] - span["start"] for span in removed + added)
    return {
        "equal": False,
        "likeness": 1 - edited_chars / total_chars,
        "removed": removed,
        "added": added,
    }


def _find_unmatched_nodes(left: list[dict], right: list[dict]) -> Iterator[dict]:
    """Yield the multiset difference `left - right`, matching nodes by digest."""
    remaining_counts = Counter(node["digest"] for node in right)
    for node in left:
        if remaining_counts.get(node["digest"]):
            remaining_counts[node["digest"]] -= 1
        else:
            yield node


def _nodes_to_spans(nodes: Iterator[dict]) -> list[dict]:
    spans = []
    for node in nodes:
        if spans and spans[-1]["end"] == node["start"]:
            spans[-1]["end"] = node["end"]
        else:
            spans.append({"start": node["start"], "end": node["end"]})
    return spans
