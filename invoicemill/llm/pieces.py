"""SentencePiece BPE: encode texts to the token ids of a given model, and decode them back.

The sentencepiece library is only used to load the model. BPE merging is implemented here and is
vectorised over the distinct words of a batch: their symbols are stored in one flat array, and each
iteration merges every word's best-ranked pair and compacts the array, until no merges remain.
"""

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from invoicemill.llm import arrays, tasks

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE = ord(" ")
_NO_RANK = np.iinfo(np.int32).max
_SYMBOLS_PER_BATCH = 1 << 17
# Control tokens decode to this byte. It never occurs in valid UTF-8, so it acts as a delimiter.
_CONTROL = b"\xff"
_INVALID_BYTE = re.compile("[\udc80-\udcfe]")


class PieceModel:
    """A BPE model with byte fallback whose only normalisation is to prepend a space to each text."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor) -> None:
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self.size = len(processor)
        self._unknown_id = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "i4"
        )
        self._surfaces = pa.array(
            [_piece_to_bytes(processor, piece_id) for piece_id in range(self.size)]
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        }
        self._has_space = np.zeros(self.size, bool)
        self._has_space[
            [piece_id for text, piece_id in vocab.items() if text[0] == " "]
        ] = True
        self._characters = _IntHashTable(
            {ord(text): vocab[text] for text in vocab if len(text) == 1}
        )
        self._neighbours = _IntHashTable(
            {
                ord(left) << 32 | ord(right): 1
                for text in vocab
                for left, right in zip(text, text[1:])
            }
        )
        merges = [
            (vocab[text[:split]], vocab[text[split:]], piece_id)
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        ]
        self._merges = _IntHashTable(
            {left << 32 | right: piece_id for left, right, piece_id in merges}
        )
        scores = [-processor.get_score(piece_id) for piece_id in range(self.size)]
        _, ranks, rank_counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        self._ranks = np.append(ranks, _NO_RANK).astype(np.int32)
        # A merge can be applied at several positions of a word in one iteration, unless applying
        # the leftmost one could create a pair that takes priority over the others.
        self._in_parallel = rank_counts[ranks] == 1
        *operands, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        for operand_ids in operands:
            self._in_parallel[operand_ids[ranks[merged_ids] <= ranks[operand_ids]]] = (
                False
            )
        # Space-only pieces share one rank, so the longest of them consumes a long run from the left.
        self._longest_blank = max(
            (len(text) for text in vocab if not text.strip(" ")), default=1
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, by default `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

        Raises ValueError unless encoding each of the model's pieces matches sentencepiece's output.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        model = cls(processor)
        validation_texts = [
            processor.id_to_piece(piece_id) for piece_id in range(model.size)
        ]
        validation_texts += [" " * 100 + "A\t\N{LATIN SMALL LIGATURE FI}  \U000e0001 "]
        if model.encode_texts(
            pa.array(validation_texts)
        ).to_pylist() != processor.encode(
            validation_texts, add_bos=True, add_eos=True, num_threads=1
        ):
            raise ValueError(
                f"{path} is no BPE model with byte fallback and plain normalisation"
            )
        return model

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts to token ids."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        )
        data, offsets = arrays.flatten_bytes(texts)
        # No piece has a space after a non-space character, so each run of spaces starts a new word.
        is_space = data == _SPACE
        is_word_start = np.append(is_space & arrays.is_run_start(is_space), True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = arrays.as_binary_array(data, word_offsets).dictionary_encode()
        chunks = arrays.bounded_slices(
            arrays.byte_lengths(words.dictionary), _SYMBOLS_PER_BATCH
        )
        encoded_chunks = [
            self._encode_words(words.dictionary[chunk]) for chunk in chunks
        ]
        ids_by_word = pa.concat_arrays(
            [pa.array([], pa.list_(pa.int32())), *encoded_chunks]
        )
        ids_by_word = ids_by_word.take(words.indices)
        offsets = ids_by_word.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        bos_eos_ids = np.tile([self.begin_id, self.end_id], len(texts))
        ids = np.insert(
            ids_by_word.flatten().to_numpy(), np.repeat(offsets, 2)[1:-1], bos_eos_ids
        )
        return arrays.as_list_array(ids, offsets + 2 * np.arange(len(offsets)))

    def decode_ids(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode a batch of token id sequences to texts."""
        ids = np.where((ids >= 0) & (ids < self.size), ids, self._unknown_id)
        joined = pc.binary_join(
            arrays.as_list_array(self._surfaces.take(ids), offsets), b""
        )
        texts = []
        for start, data in zip(offsets.tolist(), joined.to_pylist()):
            body = data.lstrip(_CONTROL)
            if body and self._has_space[ids[start + len(data) - len(body)]]:
                body = body[1:]
            texts.append("".join(map(_decode_utf8, body.split(_CONTROL))))
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = arrays.flatten_bytes(words)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        char_ids = self._characters.get(code_points)
        is_start = self._stretches(
            code_points, np.searchsorted(char_offsets, offsets[:-1])
        )
        # Store each piece id at its first byte. Out-of-vocabulary characters use byte fallback.
        ids = np.full(len(data), -1, np.int32)
        ids[char_offsets] = self._merge(char_ids, is_start)
        is_fallback = np.repeat(char_ids < 0, np.diff(char_offsets, append=len(data)))
        ids[is_fallback] = self._byte_ids[data[is_fallback]]
        return arrays.as_list_array(
            ids[ids >= 0], arrays.lengths_to_offsets(ids >= 0)[offsets]
        )

    def _stretches(
        self, code_points: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Mark segment starts, splitting words wherever no merge can cross to save iterations."""
        is_start = np.append(
            True, self._neighbours.get(code_points[:-1] << 32 | code_points[1:]) < 0
        )
        is_start[word_starts] = True
        space_counts = np.add.reduceat(
            code_points == _SPACE, word_starts, dtype=np.int64
        )
        split_counts = np.maximum(space_counts // self._longest_blank - 2, 0)
        is_start[
            np.repeat(word_starts, split_counts)
            + self._longest_blank * arrays.concat_ranges(1, split_counts)
        ] = True
        return is_start

    def _merge(self, symbols: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Apply all merges, returning each piece id at its first symbol's index and -1 elsewhere."""
        piece_ids = np.full(len(symbols), -1, np.int64)
        symbols, positions = symbols.copy(), np.arange(len(symbols))
        pairs = self._pairs(symbols, is_start, positions)
        while len(symbols):
            starts, lengths = arrays.find_runs(is_start)
            ranks = self._ranks[pairs]
            best_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = best_ranks != _NO_RANK
            finished = np.flatnonzero(~is_active)
            piece_ids[positions[finished]] = symbols[finished]

            matches = np.flatnonzero((ranks == best_ranks) & is_active)
            is_leftmost = arrays.is_run_start(np.searchsorted(starts, matches, "right"))
            overlaps = (
                arrays.get_positions_in_runs(
                    arrays.is_run_start(matches - np.arange(len(matches)))
                )
                % 2
            )
            matches = matches[
                is_leftmost | (self._in_parallel[pairs[matches]] & (overlaps == 0))
            ]
            symbols[matches] = pairs[matches]

            is_active[matches + 1] = False
            active = np.flatnonzero(is_active)
            symbols, positions, is_start, pairs = (
                x[active] for x in (symbols, positions, is_start, pairs)
            )
            merged = np.searchsorted(active, matches)
            stale = np.concatenate([merged, merged - 1])
            pairs[stale] = self._pairs(symbols, is_start, stale)
        return piece_ids

    def _pairs(
        self, symbols: np.ndarray, is_start: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the merged piece id of each `left` symbol and the next in its segment, or -1."""
        right = np.where(left + 1 < len(symbols), left + 1, 0)
        return np.where(
            is_start[right], -1, self._merges.get(symbols[left] << 32 | symbols[right])
        )


def encode_documents(
    documents: DataFrame, model: PieceModel, packed: bool = False
) -> DataFrame:
    """Add `ids`, each full text's token ids between BOS and EOS. Null text is treated as empty.

    The column is an array of ints or, if `packed`, binary with four little-endian bytes per id.
    """

    def encode_packed(texts: pa.Array) -> pa.Array:
        ids = model.encode_texts(texts)
        return arrays.as_binary_array(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )

    udf_args = (
        (encode_packed, "binary") if packed else (model.encode_texts, "array<int>")
    )
    return documents.withColumn(
        "ids", tasks.map_text_batches(tasks.to_valid_utf8(), *udf_args)
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add a `decoded` text column from `ids`, in either array or packed form.

    Null `ids` decode to an empty string, an out-of-range id to the unknown piece's text, and
    each invalid UTF-8 byte to U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if pa.types.is_list(batch.type):
                ids = batch.flatten().fill_null(-1).to_numpy()
                offsets = arrays.lengths_to_offsets(arrays.list_lengths(batch))
            else:
                data, offsets = arrays.flatten_bytes(batch)
                ids, offsets = data.view("<u4"), offsets // 4
            for chunk in arrays.bounded_slices(np.diff(offsets), _SYMBOLS_PER_BATCH):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                yield model.decode_ids(
                    ids[chunk_offsets[0] : chunk_offsets[-1]],
                    chunk_offsets - chunk_offsets[0],
                )

    return encoded.withColumn("decoded", arrow_udf(decode_batches, "string")("ids"))


class _IntHashTable:
    """An integer hash table with vectorised lookup that returns -1 for missing keys."""

    def __init__(self, entries: dict[int, int]) -> None:
        self._keys = pd.Index(list(entries), dtype=np.int64)
        self._values = np.array([*entries.values(), -1], np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


def _piece_to_bytes(
    processor: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    """Return the bytes that a piece decodes to."""
    text = processor.id_to_piece(piece_id)
    if processor.is_control(piece_id):
        return _CONTROL
    if processor.is_byte(piece_id):
        return bytes.fromhex(text[3:5]).replace(_CONTROL, b"\xfe")
    if processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return text.replace(SPACE_MARK, " ").encode()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )
