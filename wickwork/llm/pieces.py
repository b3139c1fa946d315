"""SentencePiece BPE encoding and decoding, using dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is
*compatible*: its concatenated text encodes to those same two tokens. So among the pieces ending at
a given character, exactly one is compatible with the last token of the preceding prefix. An
Aho-Corasick automaton finds the candidates, one pass records the last token of each prefix, and
backtracking recovers the ids. No merges are applied to the text, and runtime is linear regardless
of word length.

Text is split into *words* at boundaries that no piece can span. Each distinct word is encoded once.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import math
import os
import struct
from collections.abc import Iterator, Sequence
from enum import IntEnum
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from wickwork.llm.arrays import (
    to_binary_array,
    dictionary_encode,
    flatten_bytes,
    flatten,
)
from wickwork.llm.frames import Columns, sanitize_text, with_computed_columns

_SPACE_MARKER = "▁"
# The caches persist across jobs in a reused Python worker and take about 200 bytes per entry.
_CACHED_WORDS, _CACHED_PAIRS, _LONGEST_CACHED_WORD = 1 << 17, 1 << 18, 64

# Protobuf field numbers for the model file and its nested messages.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2

# SentencePiece emits one replacement character per invalid UTF-8 byte.
_DECODE_ERROR_HANDLER = "wickwork-replace-each-byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


class _PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    BYTE = 6


def read_model(path: str | None = None) -> bytes:
    """Read a local model file, defaulting to the 32k BPE model in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ).read_bytes()


def encode(
    documents: DataFrame, model: bytes, keep: Sequence[str] | None = None
) -> DataFrame:
    """Tokenize each full text into an ``ids`` column, without BOS or EOS tokens.

    Null or empty text yields an empty array. Each row is encoded independently, regardless of its
    other columns. If given, ``keep`` selects the input columns to retain. An existing ``ids``
    column is replaced.
    """
    broadcast_model = _broadcast_model(documents, model)

    def encode_batch(texts: pa.Array) -> Columns:
        return [tokenizer_for(broadcast_model.value).encode(texts)]

    return with_computed_columns(
        documents, sanitize_text(), encode_batch, "ids array<int>", keep
    )


def decode(df: DataFrame, model: bytes, keep: Sequence[str] | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column.

    A null array decodes to an empty string and null ids are skipped. Out-of-vocabulary ids raise
    an error.
    """
    broadcast_model = _broadcast_model(df, model)

    def decode_batch(ids: pa.Array) -> Columns:
        return [tokenizer_for(broadcast_model.value).decode(ids)]

    ids = coalesce(array_compact("ids"), array())
    return with_computed_columns(df, ids, decode_batch, "decoded string", keep)


def round_trip(
    documents: DataFrame, model: bytes, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode and decode in one pass, avoiding a second transfer to the Python workers."""
    broadcast_model = _broadcast_model(documents, model)

    def round_trip_batch(texts: pa.Array) -> Columns:
        tokenizer = tokenizer_for(broadcast_model.value)
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    return with_computed_columns(
        documents,
        sanitize_text(),
        round_trip_batch,
        "ids array<int>, decoded string",
        keep,
    )


@functools.lru_cache(maxsize=1)
def tokenizer_for(model: bytes) -> Tokenizer:
    """Return a per-process tokenizer so that its caches are reused across tasks."""
    return Tokenizer(model)


class Tokenizer:
    """Tokenizer for BPE models with byte fallback and no normalization. Rejects other models."""

    def __init__(self, model: bytes) -> None:
        fields = list(_iter_protobuf_fields(model))
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        texts = [entry[_PIECE_TEXT].decode() for entry in entries]
        piece_types = np.array(
            [entry.get(_PIECE_KIND, _PieceType.NORMAL) for entry in entries]
        )
        _check_supported(trainer, normalizer, denormalizer, piece_types)

        self._prefix = _SPACE_MARKER if normalizer.get(_DUMMY_PREFIX, 1) else ""
        self._scores: dict[str, float] = {}
        self._packed_ids: dict[str, bytes] = {}
        self._packed_bytes: dict[int, bytes] = {}
        self._automaton = ahocorasick.Automaton()
        surfaces = [b""] * len(entries)
        for token_id, (entry, text, piece_type) in enumerate(
            zip(entries, texts, piece_types.tolist())
        ):
            if piece_type == _PieceType.NORMAL:
                (self._scores[text],) = struct.unpack(
                    "<f", entry.get(_PIECE_SCORE, bytes(4))
                )
                self._packed_ids[text] = struct.pack("<i", token_id)
                self._automaton.add_word(text, text)
                surfaces[token_id] = text.replace(_SPACE_MARKER, " ").encode()
            elif piece_type == _PieceType.BYTE:
                surfaces[token_id] = bytes.fromhex(text[3:5])
                self._packed_bytes[surfaces[token_id][0]] = struct.pack("<i", token_id)
            elif piece_type == _PieceType.UNKNOWN:
                surfaces[token_id] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        self._automaton.make_automaton()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = piece_types == _PieceType.CONTROL
        self._has_prefix = np.array([text[:1] == self._prefix for text in texts])

        if not set("".join(self._scores)) <= self._scores.keys():
            raise ValueError(
                "unsupported SentencePiece model: its pieces hold unknown characters"
            )
        self._may_touch = np.zeros(1 << 16, bool)
        vocab_bytes = b"\xff".join(
            piece.replace(_SPACE_MARKER, " ").encode() for piece in self._scores
        )
        self._may_touch[_byte_pairs(np.frombuffer(vocab_bytes, np.uint8))] = True
        self._may_touch[np.arange(1 << 16) & 0xC0 == 0x80] = (
            True  # UTF-8 continuation bytes
        )

        self._history = functools.cache(self._history)
        self.are_compatible = functools.lru_cache(_CACHED_PAIRS)(self.are_compatible)
        self._encode_short_word = functools.lru_cache(_CACHED_WORDS)(self._encode_word)

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, _SPACE_MARKER, " ")
        prefixed = pc.utf8_replace_slice(texts, 0, 0, " " * len(self._prefix))
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_touch[_byte_pairs(data)]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words, codes = dictionary_encode(to_binary_array(data, word_offsets))
        encoded_words = [
            (
                self._encode_word(word)
                if len(word) > _LONGEST_CACHED_WORD
                else self._encode_short_word(word)
            )
            for word in words.to_pylist()
        ]
        ids, id_offsets = flatten_bytes(
            pa.array(encoded_words, pa.large_binary()).take(codes)
        )
        row_offsets = id_offsets[np.searchsorted(word_offsets, offsets)] // 4
        return pa.LargeListArray.from_arrays(row_offsets, ids.view("<i4"))

    def decode(self, id_lists: pa.Array) -> list[str]:
        values, offsets = flatten(id_lists)
        data, byte_offsets = flatten_bytes(self._surfaces.take(values))
        ids = values.to_numpy()
        is_control = self._is_control[ids]

        # Control tokens produce no text, but a multi-byte character cannot span one.
        segment_offsets = np.union1d(offsets, np.flatnonzero(is_control))
        segments = to_binary_array(data, byte_offsets[segment_offsets]).to_pylist()
        segments = [
            segment.decode(errors=_DECODE_ERROR_HANDLER) for segment in segments
        ]
        # Strip the dummy prefix space added during encoding from the first non-control token.
        visible_indices = np.flatnonzero(~is_control)
        prefix_lengths = np.append(self._has_prefix[ids[visible_indices]], False)[
            np.searchsorted(visible_indices, offsets[:-1])
        ]
        row_ranges = itertools.pairwise(np.searchsorted(segment_offsets, offsets))
        return [
            "".join(segments[start:stop])[skip:]
            for (start, stop), skip in zip(row_ranges, prefix_lengths.tolist())
        ]

    def are_compatible(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly these two pieces.

        Replays the merges of both pieces, highest score first and leftmost on ties. The pair is
        incompatible if a merge across the boundary would ever take priority. ``left`` may be empty.
        """
        right_steps = self._history(right)
        if not left or not right_steps:
            return bool(right_steps)
        left_steps, i, j = self._history(left), 0, 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(last + first)
            if (
                boundary_score is not None
                and boundary_score > left_score
                and boundary_score >= right_score
            ):
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of building a piece.

        Returns an empty list if the piece is unreachable by BPE merges and so is never emitted.
        """
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(a + b, -math.inf)
                for a, b in itertools.pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return steps if len(symbols) == 1 else []
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _encode_word(self, word_bytes: bytes) -> bytes:
        """Encode a word as packed int32 token ids.

        A prefix ending in an unknown character has no last token; that character uses byte fallback.
        """
        word = word_bytes.decode().replace(" ", _SPACE_MARKER)
        last_tokens = [""] * (len(word) + 1)
        are_compatible = self.are_compatible
        for pos, piece in self._automaton.iter(word):
            end = pos + 1
            if not last_tokens[end] and are_compatible(
                last_tokens[end - len(piece)], piece
            ):
                last_tokens[end] = piece

        reversed_ids, end = [], len(word)
        while end:
            if piece := last_tokens[end]:
                reversed_ids.append(self._packed_ids[piece])
            else:
                reversed_ids += (
                    self._packed_bytes[byte] for byte in word[end - 1].encode()[::-1]
                )
            end -= len(piece) or 1
        return b"".join(reversed_ids[::-1])


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _broadcast_model(df: DataFrame, model: bytes) -> Broadcast[bytes]:
    """Validate the model on the driver, then broadcast it."""
    tokenizer_for(model)
    return df.sparkSession.sparkContext.broadcast(model)


def _check_supported(
    trainer: dict, normalizer: dict, denormalizer: dict, piece_types: np.ndarray
) -> None:
    violations = {
        "it is not a BPE model": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "it has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "it puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "it rewrites its input": normalizer.get(_CHARACTER_MAP),
        "it rewrites its output": denormalizer.get(_CHARACTER_MAP),
        "it squeezes spaces": normalizer.get(_SQUEEZE_SPACES, 1),
        "it does not escape spaces": not normalizer.get(_ESCAPE_SPACES, 1),
        "it has user-defined or unused pieces": not np.isin(
            piece_types, list(_PieceType)
        ).all(),
    }
    if reasons := [reason for reason, is_violated in violations.items() if is_violated]:
        raise ValueError(f"unsupported SentencePiece model: {'; '.join(reasons)}")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a serialized protobuf message."""

    def read_varint() -> int:
        nonlocal pos
        value = 0
        for shift in itertools.count(0, 7):
            byte, pos = message[pos], pos + 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value

    pos = 0
    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + length]
            pos += length
