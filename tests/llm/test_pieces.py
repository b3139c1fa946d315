from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from wickwork.llm import jobs, pieces
from wickwork.sources.literal import create_literal_df

MODEL = pieces.read_model()
TOKENIZER = pieces.tokenizer_for(MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)

# Runs of spaces all have the same score, so they exercise tie-breaking between BPE merges.
FRAGMENTS = [
    " ",
    " " * 9,
    "▁",
    "a",
    "in",
    "the",
    "ing",
    "\n",
    "\r",
    "=",
    "--",
    "é",
    "<s>",
    "\x00",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
IDS = st.lists(
    st.integers(0, 270) | st.integers(0, 31_999) | st.sampled_from([0, 1, 2])
)


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS))
def test_encode_matches_sentencepiece(texts):
    ids = TOKENIZER.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [REFERENCE_TOKENIZER.encode(text) for text in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(IDS))
def test_decode_matches_sentencepiece_including_invalid_utf8(sequences):
    texts = TOKENIZER.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert texts == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in sequences
    ]


def test_encode_matches_sentencepiece_for_adjacent_vocab_pieces():
    vocab = [
        REFERENCE_TOKENIZER.id_to_piece(piece_id)
        for piece_id in range(259, len(REFERENCE_TOKENIZER))
    ]
    texts = [left + right for left, right in zip(vocab, vocab[1:])]
    assert TOKENIZER.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_round_trip_preserves_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 250_000)]),
        (None, "no id"),
        *[(1, "twice")] * 2,
    ]
    encoded_df = pieces.encode(
        with_conflicting_columns(documents(spark, rows), "ids", "decoded"), MODEL
    )
    decoded_df = pieces.decode(encoded_df, MODEL)
    assert to_sorted_tuples(
        decoded_df.select("doc_id", "decoded", "`odd.name`")
    ) == to_sorted_tuples([(doc_id, text or "", "decoy") for doc_id, text in rows])


def test_decode_skips_null_ids_and_empty_input_returns_no_rows(spark):
    ids_df = create_literal_df(spark, [(None,), ([None, 264],)], "ids array<int>")
    assert to_sorted_tuples(pieces.decode(ids_df, MODEL, keep=[])) == [("",), ("a",)]
    assert pieces.round_trip(documents(spark, []), MODEL).isEmpty()


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="not a BPE model"):
        pieces.Tokenizer(b"")


def test_sample_document_digests_match_sentencepiece(spark, data_dir):
    expected = []
    for row in jobs.read_table(spark, data_dir / "sf0.001", "documents").collect():
        ids = REFERENCE_TOKENIZER.encode(row.text)
        texts = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        expected.append(
            (row.doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert to_sorted_tuples(
        jobs.piece_round_trip(spark, data_dir / "sf0.001")
    ) == to_sorted_tuples(expected)
