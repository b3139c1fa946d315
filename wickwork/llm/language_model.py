"""Score documents by their probability under language models trained on the corpus itself.

``score`` comes from a causal self-attention model over subword ids, and ``base_score`` from a
smoothed unigram baseline. Both treat a text as its ASCII-lowercased words followed by one EOS
token, and both are trained on every token of every training document.

The text is scanned twice: once to count words and once to encode them. The attention model then
uses the materialized token ids. It is trained in a few phases: each task trains a local copy of the
weights on its partition of that phase's documents, and Spark averages the weight deltas.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from wickwork.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    dictionary_encode,
    flatten_bytes,
    offsets_to_row_indices,
    row_sums,
    split_words,
    hash_strings,
)
from wickwork.llm.attention import Architecture, AttentionModel, Trainer, TokenWindows
from wickwork.llm.frames import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    stored,
    sanitize_text,
    with_computed_columns,
)

# (relative share of the training documents, learning rate) per phase. The short early phases let
# all replicas converge on the same features before they train independently for longer.
TRAINING_PHASES = ((1, 0.01), (3, 0.01), (12, 0.004))

_SMOOTHING = 0.1
_TOKEN_ID_DTYPE = np.dtype("<u2")
_MAX_COMMON_WORD_LENGTH = 40
# Count words in large batches so that each task emits fewer partial counts.
_WORD_COUNT_BATCH_BYTES = 12 << 20

_PREPARED_SCHEMA = (
    "n_words long, n_common long, common_sum double, rare array<struct<word:string,times:long>>,"
    " ids binary"
)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    tokenizer: bytes,
    architecture: Architecture = Architecture(),
    phases: Sequence[tuple[int, float]] = TRAINING_PHASES,
    common_words: int = 1 << 19,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and return log10 probabilities for every row.

    ``base_score`` sums ``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` over a text's ``n_tokens`` tokens
    (words plus EOS), where ``c`` is the token's count among the ``N`` training tokens
    (``train_tokens``), of which ``V`` are distinct. ``n_known`` is the number of the text's tokens
    seen in training. ``tokenizer`` is a serialized SentencePiece model. ``score`` varies slightly
    with the partitioning of the input.

    At most ``common_words`` of the most frequent words are broadcast, which removes the hot keys
    from the join that looks up the counts of the remaining words.

    A null or empty text is a single EOS token. Every row is counted and scored regardless of its
    id, and a null ``held_out`` is treated as true. Other columns are ignored. Without training rows
    both models are uniform. Empty input returns an empty result.
    """
    docs_df = documents.select(
        "doc_id",
        coalesce(held_out, lit(True)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    word_counts = _count_words(docs_df.filter(~col("held_out")))
    vocab = _Vocabulary.of(word_counts, tokenizer, common_words)
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocab)
    prepared = with_computed_columns(
        docs_df,
        col("text"),
        lambda texts: broadcast_vocab.value.look_up(texts),
        _PREPARED_SCHEMA,
        keep=["doc_id", "held_out"],
    )
    prepared = stored(prepared.withColumn("row", monotonically_increasing_id()))
    broadcast_vocab.destroy()

    model, weights = _train(
        prepared.filter(~col("held_out")), tokenizer, architecture, phases
    )
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast((model, weights))

    def score_batch(token_ids: pa.Array) -> Columns:
        model, weights = broadcast_model.value
        return [model.log10_probabilities(weights, _build_windows(model, token_ids))]

    keep_cols = ["row", "doc_id", "held_out", "n_words", "n_common", "common_sum"]
    scored = with_computed_columns(
        prepared, col("ids"), score_batch, "score double", keep_cols
    )
    return _with_base_scores(scored, prepared, word_counts)


@dataclass(frozen=True)
class _Vocabulary:
    """The common words sorted by hash, with their smoothed log counts and their subword ids."""

    hashes: np.ndarray
    words: pa.Array
    logs: np.ndarray
    ids: pa.Array
    tokenizer: bytes

    @classmethod
    def of(cls, word_counts: DataFrame, tokenizer: bytes, limit: int) -> _Vocabulary:
        if len(_load_processor(tokenizer)) > np.iinfo(_TOKEN_ID_DTYPE).max + 1:
            raise ValueError("the tokenizer may have 65,536 ids at most")
        freq_bucket = floor(8 * log2("count"))
        short_words = word_counts.filter(
            octet_length("word") <= _MAX_COMMON_WORD_LENGTH
        )
        histogram = sorted(
            short_words.groupBy(freq_bucket).count().collect(), reverse=True
        )
        cumulative_sizes = itertools.accumulate(size for _, size in histogram)
        cutoff = next(
            (row[0] for row, size in zip(histogram, cumulative_sizes) if size > limit),
            -1,
        )

        def hash_and_encode(words: pa.Array) -> Columns:
            return [
                hash_strings(words).view(np.int64),
                _encode_subwords(words, tokenizer),
            ]

        # The empty string is a sentinel: it matches nothing, but keeps the vocabulary non-empty.
        common_df = short_words.filter(freq_bucket > cutoff).union(
            word_counts.sparkSession.sql("SELECT '', 0")
        )
        table = with_computed_columns(
            common_df, col("word"), hash_and_encode, "hash long, ids binary"
        ).toArrow()
        words, counts, hashes, token_ids = (
            c.combine_chunks() for c in table.sort_by("hash").columns
        )
        log_counts = np.log10(counts.to_numpy() + _SMOOTHING)
        return cls(
            hashes.to_numpy(),
            words,
            log_counts,
            token_ids.cast(pa.large_binary()),
            tokenizer,
        )

    def look_up(self, texts: pa.Array) -> Columns:
        """Return ``_PREPARED_SCHEMA`` columns: word statistics, rare words to join, token ids."""
        words, offsets = split_words(pc.ascii_lower(texts))
        distinct, codes = dictionary_encode(words)
        hashes = hash_strings(distinct).view(np.int64)
        order = np.argsort(hashes)
        distinct = distinct.take(order)
        vocab_idx = np.searchsorted(self.hashes[:-1], hashes[order])
        is_common = pc.equal(distinct, self.words.take(vocab_idx)).to_numpy(
            zero_copy_only=False
        )
        vocab_idx = vocab_idx[is_common]
        rare_words = distinct.filter(~is_common)

        # Remap the dictionary codes so that common words come first.
        code_map = np.empty_like(order)
        code_map[np.append(order[is_common], order[~is_common])] = np.arange(len(order))
        codes = code_map.take(codes)
        is_rare = codes >= len(vocab_idx)
        rare_codes = codes[is_rare] - len(vocab_idx)

        keys, counts = np.unique(
            offsets_to_row_indices(offsets)[is_rare] << 32 | rare_codes,
            return_counts=True,
        )
        rare_batch = pa.record_batch(
            {"word": rare_words.take(keys & 0xFFFFFFFF), "times": counts}
        )
        rare_offsets = np.searchsorted(keys, np.arange(len(offsets)) << 32)
        encoded_words = pa.concat_arrays(
            [self.ids.take(vocab_idx), _encode_subwords(rare_words, self.tokenizer)]
        )
        id_bytes, id_offsets = flatten_bytes(encoded_words.take(codes))
        return [
            np.diff(offsets),
            row_sums(~is_rare, offsets, np.int64),
            row_sums(
                np.pad(self.logs[vocab_idx], (0, len(rare_words))).take(codes), offsets
            ),
            pa.LargeListArray.from_arrays(rare_offsets, rare_batch.to_struct_array()),
            to_binary_array(id_bytes, id_offsets[offsets]),
        ]


@functools.lru_cache(maxsize=1)
def _load_processor(tokenizer: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=tokenizer)


def _encode_subwords(words: pa.Array, tokenizer: bytes) -> pa.Array:
    encoded = _load_processor(tokenizer).encode(words.to_pylist(), num_threads=1)
    token_ids = np.fromiter(itertools.chain.from_iterable(encoded), _TOKEN_ID_DTYPE)
    return to_binary_array(
        token_ids.view(np.uint8),
        lengths_to_offsets(list(map(len, encoded))) * _TOKEN_ID_DTYPE.itemsize,
    )


def _build_windows(model: AttentionModel, packed_ids: pa.Array) -> TokenWindows:
    data, offsets = flatten_bytes(packed_ids)
    return model.windows(
        data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize
    )


def _count_words(documents: DataFrame) -> DataFrame:
    def count_batch_words(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _WORD_COUNT_BATCH_BYTES):
            yield pc.value_counts(
                split_words(pc.ascii_lower(batch["text"]))[0]
            ).flatten()

    partial_counts = map_batches(
        documents.select("text"), count_batch_words, "word string, count long"
    )
    return stored(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))


def _sum_sparse_vectors(entries: DataFrame, length: int) -> np.ndarray:
    """Sum the tasks' sparse (place, value) vectors. The result is as large as the model."""
    table = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(table["place"].to_numpy(), table["value"].to_numpy(), length)


def _train(
    train_df: DataFrame,
    tokenizer: bytes,
    architecture: Architecture,
    phases: Sequence[tuple[int, float]],
) -> tuple[AttentionModel, np.ndarray]:
    processor = _load_processor(tokenizer)
    vocab_size = len(processor)
    eos_id = processor.eos_id()

    def count_tokens(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(vocab_size)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(_TOKEN_ID_DTYPE),
                minlength=vocab_size,
            )
            counts[eos_id] += batch.num_rows
        yield np.flatnonzero(counts), counts[counts > 0]

    counts = _sum_sparse_vectors(
        map_batches(train_df.select("ids"), count_tokens, "place int, value double"),
        vocab_size,
    )
    model = AttentionModel(counts, processor.bos_id(), eos_id, architecture)
    weights = model.initial_weights()
    phase_bounds = lengths_to_offsets([share for share, _ in phases]).tolist()
    bucket = pmod(xxhash64("doc_id", "n_words"), lit(phase_bounds[-1]))
    for (low, high), (_, learning_rate) in zip(
        itertools.pairwise(phase_bounds), phases
    ):
        weights = _run_training_round(
            model,
            weights,
            train_df.filter(bucket.between(low, high - 1)),
            learning_rate,
        )
    return model, weights


def _run_training_round(
    model: AttentionModel,
    weights: np.ndarray,
    train_df: DataFrame,
    learning_rate: float,
) -> np.ndarray:
    """Train one replica per task and apply the mean weight delta, weighted by token count."""
    broadcast_model = train_df.sparkSession.sparkContext.broadcast((model, weights))

    def train_partition(batches: Batches) -> Iterator[Columns]:
        model, initial_weights = broadcast_model.value
        trainer = Trainer(model, initial_weights, learning_rate)
        for batch in slice_batches(batches, "ids"):
            trainer.learn(_build_windows(model, batch["ids"]))
        deltas = np.append(trainer.weights - initial_weights, 1) * trainer.tokens
        yield np.flatnonzero(deltas), deltas[deltas != 0]

    deltas_df = map_batches(
        train_df.select("ids"), train_partition, "place int, value double"
    )
    total = _sum_sparse_vectors(deltas_df, len(weights) + 1)
    broadcast_model.destroy()
    return weights + (total[:-1] / max(total[-1], 1)).astype(np.float32)


def _with_base_scores(
    scored: DataFrame, prepared: DataFrame, word_counts: DataFrame
) -> DataFrame:
    eos_count = prepared.filter(~col("held_out")).count()
    vocab_size, total_words = word_counts.agg(count("*"), F.sum("count")).first()
    total_tokens = (total_words or 0) + eos_count
    denominator = total_tokens + _SMOOTHING * (vocab_size + (eos_count > 0) + 1)

    rare_stats = (
        prepared.select("row", inline("rare")).join(word_counts, "word").groupBy("row")
    )
    rare_stats = rare_stats.agg(
        F.sum("times").alias("n_rare"),
        F.sum(col("times") * log10(col("count") + _SMOOTHING)).alias("rare_sum"),
    )
    num_tokens = col("n_words") + 1
    num_known = col("n_common") + zeroifnull("n_rare") + int(eos_count > 0)
    log_count_sum = col("common_sum") + zeroifnull("rare_sum")
    log_count_sum += (num_tokens - num_known) * math.log10(_SMOOTHING)
    log_count_sum += math.log10(eos_count + _SMOOTHING) if eos_count else 0
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "held_out",
        num_tokens.alias("n_tokens"),
        num_known.alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - num_tokens * math.log10(denominator)).alias("base_score"),
        "score",
    )
