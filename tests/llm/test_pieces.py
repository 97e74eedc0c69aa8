"""Test that encoding and decoding exactly match the sentencepiece library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from invoicemill.llm.arrays import lengths_to_offsets
from invoicemill.llm.pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode_documents,
    encode_documents,
)
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def test_encode_matches_sentencepiece_on_ties_overlaps_and_repeats(model, library):
    rng = random.Random(0)
    alphabets = [
        " ",
        " a",
        "ab",
        "-=",
        "an ",
        "▁ \n\t",
        "e.*_",
        "漢😀\U000e0001é\0",
        "<s>/",
    ]
    texts = ["".join(rng.choices(x, k=rng.randint(0, 120))) for x in alphabets * 300]
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    texts += [
        "".join(rng.choices(pieces, k=4)) * rng.randint(1, 4) for _ in range(5_000)
    ]
    texts += [piece.strip("▁") * 7 for piece in pieces[::5]]
    assert model.encode_texts(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("unit", [" ", "a", "ab", "-", "漢字", "7"])
def test_encode_matches_sentencepiece_on_very_long_word(model, library, unit):
    text = unit * 100_003 + "end"
    assert model.encode_texts(pa.array([text])).to_pylist() == [library.encode(text)]


def test_decode_matches_sentencepiece_on_arbitrary_ids(model, library):
    rng = random.Random(1)
    candidate_ids = [
        0,
        1,
        2,
        13,
        35,
        132,
        153,
        162,
        229,
        243,
        257,
        258,
        259,
        264,
        28705,
        28726,
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randint(0, 7)) for _ in range(5_000)]
    ids = np.array([piece_id for sequence in sequences for piece_id in sequence])
    decoded = model.decode_ids(
        ids, lengths_to_offsets([len(sequence) for sequence in sequences])
    )
    assert decoded.to_pylist() == [library.decode(sequence) for sequence in sequences]
    assert (
        model.decode_ids(np.array([-1, 10**6]), np.arange(3)).to_pylist() == [" ⁇ "] * 2
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, model, library, packed):
    input_df = with_conflicting_columns(
        documents(spark, edge_case_rows()), "ids", "decoded"
    )
    rows = decode_documents(encode_documents(input_df, model, packed), model).collect()
    assert len(rows) == len(edge_case_rows()) and conflicting_columns_preserved(rows)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        assert ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_handles_empty_input_empty_text_and_null_ids(spark, model):
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).collect()
        == []
    )
    assert model.encode_texts(pa.array(["", ""])).to_pylist() == [[1, 2], [1, 2]]
    null_ids_df = spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids")
    assert decode_documents(null_ids_df, model).first().decoded == ""
