from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
    split_into_words,
)
from wickwork.llm import jobs, pieces
from wickwork.llm.arrays import lengths_to_offsets
from wickwork.llm.attention import Architecture, AttentionModel, Trainer
from wickwork.llm.fitting import is_held_out
from wickwork.llm.language_model import score_documents

TOKENIZER = pieces.read_model()
SIZE, BEGIN, END = 30, 1, 2
TINY_MODEL = AttentionModel(
    np.arange(SIZE) ** 2, BEGIN, END, Architecture(4, 6, 5, 3, 3)
)


def random_weights():
    return np.random.default_rng(0).normal(0, 0.5, len(TINY_MODEL.initial_weights()))


def test_each_token_and_eos_is_scored_exactly_once():
    sequences = [[], [5], [5, 6, 7], list(range(3, 20))]
    windows = TINY_MODEL.windows(
        np.array(sum(sequences, [])), lengths_to_offsets(list(map(len, sequences)))
    )
    assert windows.ids[:, 3:][windows.is_scored].tolist() == [
        token for sequence in sequences for token in [*sequence, END]
    ]
    assert windows.ids[windows.bounds[:-1], :3].tolist() == [[BEGIN] * 3] * 4


def test_probabilities_sum_to_one_and_ignore_future_tokens():
    ids = np.tile([9, 4, 27, 13, 0, 8], (SIZE, 1))
    ids[:, 4] = np.arange(SIZE)
    prev_probs, current_probs, next_probs = (
        TINY_MODEL.forward(random_weights(), ids)[0].reshape(SIZE, 3).T
    )
    assert np.ptp(prev_probs) < 1e-12 < np.ptp(next_probs)
    assert current_probs.sum() == pytest.approx(1)


def test_gradients_match_finite_differences():
    ids = np.random.default_rng(1).integers(SIZE, size=(4, 6))
    weights = random_weights()
    is_scored = np.arange(12) % 5 > 0
    dense_grads, input_grads = TINY_MODEL.forward(weights, ids)[1](is_scored)
    embedding_grads = np.zeros((SIZE, 4))
    np.add.at(embedding_grads, ids[:, :-1], input_grads)

    def compute_loss(params):
        return -np.log2(TINY_MODEL.forward(params, ids)[0][is_scored]).sum()

    numeric_grads = [
        (compute_loss(weights + h) - compute_loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    assert np.append(dense_grads, embedding_grads) == pytest.approx(
        numeric_grads, abs=1e-5
    )


def test_probabilities_are_numerically_stable_for_large_logits():
    ids = np.tile([9, 4, 27, 13, 0, 8], (SIZE, 1))
    ids[:, 5] = np.arange(SIZE)
    probabilities = TINY_MODEL.forward(40 * random_weights().astype(np.float32), ids)[
        0
    ][2::3]
    assert probabilities.min() > 0 and probabilities.sum() == pytest.approx(1)


def test_loss_stays_optimal_after_extended_training():
    # Each pair is one of eight random tokens followed by a fixed successor, so its entropy is 3 bits.
    ids = (np.random.default_rng(3).integers(3, 11, size=(200_000, 1)) + [0, 8]).ravel()
    model = AttentionModel(np.bincount(ids), BEGIN, END, Architecture())
    windows = model.windows(ids, np.arange(101) * 4000)
    trainer = Trainer(model, model.initial_weights(), 0.02)
    for _ in range(12):
        trainer.learn(windows)
    loss_bits = -model.log10_probabilities(trainer.weights, windows).sum() / math.log10(
        2
    )
    assert loss_bits / 200_000 == pytest.approx(3, abs=0.1)


def test_attention_learns_to_copy_token_two_positions_back():
    pairs = np.random.default_rng(2).integers(3, 11, size=(20_000, 2))
    ids = np.tile(pairs, 10).ravel()
    model = AttentionModel(np.bincount(ids), BEGIN, END, Architecture(branches=4))
    windows = model.windows(ids, np.arange(len(pairs) + 1) * 20)
    trainer = Trainer(model, model.initial_weights(), 0.01)
    trainer.learn(windows)
    # A bigram baseline would have a loss of 20 * log10(8) = 18 per 20-token sequence.
    assert model.log10_probabilities(trainer.weights, windows).mean() > -5


def test_unigram_scores_match_brute_force_on_edge_cases(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n, 50) for n in range(40)),
                generate_text(99, 30_000),
            ]
        )
    ]
    rows += [(None, "NO id here"), *[(3, "the same row twice")] * 2]
    tokenized_docs = [
        [word.encode().lower() for word in split_into_words(text)] + ["end"]
        for _, text in rows
    ]
    held_out_mask = [
        doc_id is None or zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id, _ in rows
    ]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized_docs, held_out_mask)
        if not held_out
        for token in tokens
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    expected = to_sorted_tuples(
        [
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            )
            + (
                sum(
                    math.log10((counts[token] + 0.1) / denominator) for token in tokens
                ),
            )
            for (doc_id, _), held_out, tokens in zip(
                rows, held_out_mask, tokenized_docs
            )
        ]
    )

    docs_df = with_conflicting_columns(documents(spark, rows), "held_out", "ids")
    actual = to_sorted_tuples(
        score_documents(docs_df, is_held_out(10), TOKENIZER, common_words=100)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-12
    )
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_training_improves_held_out_scores(spark, data_dir):
    docs_df = jobs.read_table(spark, data_dir / "sf0.01", "documents")
    untrained_df = score_documents(docs_df, is_held_out(10), TOKENIZER, phases=[])
    trained_df = jobs.language_scores(spark, data_dir / "sf0.01")
    untrained_score, trained_score = (
        df.filter("held_out").agg(F.sum("score")).first()[0]
        for df in (untrained_df, trained_df)
    )
    assert 0.8 * untrained_score < trained_score < 0


def test_empty_training_set_yields_uniform_models_and_empty_input_returns_no_rows(
    spark,
):
    (row,) = score_documents(
        documents(spark, [(1, "a")]), lit(True), TOKENIZER
    ).collect()
    assert row[:5] == (1, True, 2, 0, 0)
    assert row[5:] == pytest.approx((0, -2 * math.log10(32_000)), abs=1e-4)
    assert score_documents(documents(spark, []), lit(False), TOKENIZER).isEmpty()
