"""A small causal self-attention model over token ids, with backpropagation, in numpy.

One block: embeddings, one attention head with a learned relative position bias, and a
feed-forward layer, both added to the residual stream. With a single head the key and output
projections fold into ``query`` and ``value``.

A softmax over the whole vocabulary would cost a hundred times more than the rest of the model, so
the output is a two-level hierarchical softmax, balanced by frequency and with the corpus
frequencies as priors. Rare tokens share a leaf and split its probability by frequency alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wickwork.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    row_sums,
)

_PROJECTIONS = ("query", "value", "expand", "contract", "first", "second")
_BATCH_WINDOWS = 64
# Keeps weights that do not affect the loss from drifting during long training runs.
_WEIGHT_DECAY = 0.02
# Maximum norm of the query weights. With embeddings of at most unit mean square, this bounds the
# attention logits.
_QUERY_NORM = 30
# Floor for probabilities that underflow in single precision, so that scores stay finite.
_UNDERFLOW_THRESHOLD = 1e-60


@dataclass(frozen=True)
class Architecture:
    width: int = 16  # must be even
    hidden: int = 32
    window: int = 32  # tokens per window
    stride: int = 24  # tokens scored per window; the rest overlap the previous window
    branches: int = 32  # branching factor of the hierarchical softmax

    @property
    def overlap(self) -> int:
        return self.window - self.stride


@dataclass(frozen=True)
class TokenWindows:
    """Texts split into overlapping windows that score every token and end-of-text exactly once."""

    ids: np.ndarray  # per window: input ids and, shifted by one position, target ids
    is_scored: (
        np.ndarray
    )  # per window and target: false for the padding after a text's end
    bounds: np.ndarray  # offsets of each text's windows

    def batches(self, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(order), _BATCH_WINDOWS):
            indices = order[start : start + _BATCH_WINDOWS]
            yield self.ids.take(indices, axis=0), self.is_scored.take(
                indices, axis=0
            ).ravel()


class AttentionModel:
    """The model's fixed structure. Weights are a separate flat vector, which is easy to average."""

    def __init__(
        self, counts: np.ndarray, begin_id: int, end_id: int, shape: Architecture
    ) -> None:
        self.shape = shape
        self.begin_id = begin_id
        self.end_id = end_id
        frequencies = (counts + 0.1) / (counts + 0.1).sum()
        branches = shape.branches
        first = _balanced_bins(frequencies, branches)
        second = np.zeros(len(counts), int)
        for branch in range(branches):
            second[first == branch] = _balanced_bins(
                frequencies[first == branch], branches
            )
        leaves = np.bincount(first * branches + second, frequencies, branches**2)
        self._first, self._second = first, second
        self._leaf_priors = leaves.reshape(branches, branches).astype(np.float32)
        self._branch_priors = self._leaf_priors.sum(axis=1)
        self._share_of_leaf = frequencies / leaves[first * branches + second]

        distances = np.arange(shape.overlap, shape.window)[:, None] - np.arange(
            shape.window
        )
        self._is_visible = distances >= 0
        self._distances = np.maximum(distances, 0)
        self._layout = {
            "query": (shape.width, shape.width),
            "value": (shape.width, shape.width),
            "by_distance": (1, shape.window),
            "expand": (shape.width, shape.hidden),
            "contract": (shape.hidden, shape.width),
            "first": (shape.width, branches),
            "gates": (branches, shape.width),
            "second": (shape.width, branches),
            "embeddings": (len(counts), shape.width),
        }
        self._offsets = lengths_to_offsets(
            [rows * columns for rows, columns in self._layout.values()]
        )

    def initial_weights(self, seed: int = 0) -> np.ndarray:
        """Return initial weights, with which the model predicts the corpus frequencies."""
        weights = (
            np.random.default_rng(seed)
            .normal(size=self._offsets[-1])
            .astype(np.float32)
        )
        params = self._named(weights)
        for name in ("query", "value", "expand", "contract", "embeddings"):
            params[name] *= 0.15
        params["by_distance"][:] = -np.log2(1 + np.arange(self.shape.window))
        params["first"][:] = params["second"][:] = 0
        return weights

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> TokenWindows:
        """Split texts into windows, prefixing begin ids and padding the last one with end ids."""
        prefix_len = self.shape.overlap + 1
        stride = self.shape.stride
        lengths = np.diff(offsets)
        counts = lengths // stride + 1
        starts = lengths_to_offsets(prefix_len + counts * stride)
        stream = np.full(starts[-1], self.end_id, np.int32)
        stream[starts[:-1, None] + np.arange(prefix_len)] = self.begin_id
        stream[concat_ranges(starts[:-1] + prefix_len, lengths)] = ids

        window_offsets = concat_ranges(np.zeros_like(counts), counts) * stride
        windows = sliding_window_view(stream, prefix_len + stride)[
            starts[:-1].repeat(counts) + window_offsets
        ]
        is_scored = (
            np.arange(stride) <= (lengths.repeat(counts) - window_offsets)[:, None]
        )
        return TokenWindows(windows, is_scored, lengths_to_offsets(counts))

    def log10_probabilities(
        self, weights: np.ndarray, windows: TokenWindows
    ) -> np.ndarray:
        """Return the log10 probability of each text, including its end token."""
        sums = []
        for ids, is_scored in windows.batches(np.arange(len(windows.ids))):
            probabilities, _ = self.forward(weights, ids)
            sums.append(
                (np.log10(probabilities) * is_scored).reshape(len(ids), -1).sum(axis=1)
            )
        return row_sums(np.concatenate(sums), windows.bounds)

    @np.errstate(over="ignore", invalid="ignore")
    def forward(
        self, weights: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return the target probabilities for a batch of windows, and the backward function.

        The backward function takes a loss mask and returns the gradient of the loss in bits:
        a flat vector for the non-embedding weights, and one embedding row per input id.
        """
        w, shape = self._named(weights), self.shape
        w["query"] = w["query"] / shape.width
        by_window = (len(ids), shape.stride, -1)
        by_target = (len(ids) * shape.stride, -1)
        targets = ids[:, shape.overlap + 1 :].astype(np.intp).ravel()
        branch_idx, leaf_idx = self._first.take(targets), self._second.take(targets)
        row_starts = np.arange(len(targets)) * shape.branches

        inputs = w["embeddings"].take(ids[:, :-1], axis=0)
        query_inputs = inputs[:, shape.overlap :].reshape(by_target)
        queries = (query_inputs @ w["query"]).reshape(by_window)
        position_prior = (
            np.exp2(w["by_distance"]).take(self._distances) * self._is_visible
        )
        keys = inputs.mT.copy()
        attention, totals = _softmax_terms(queries @ keys, position_prior)
        attention *= 1 / totals
        context = (attention @ inputs).reshape(by_target)
        attended = context @ w["value"]
        attended += query_inputs
        hidden = (attended @ w["expand"]).reshape(by_window)
        np.maximum(hidden, np.zeros_like(hidden[0]), out=hidden)
        hidden = hidden.reshape(by_target)
        state = hidden @ w["contract"]
        state += attended

        gates = w["gates"].take(branch_idx, axis=0)
        gated = state * gates
        branch_scores, branch_totals = _softmax_terms(
            state @ w["first"], self._branch_priors
        )
        leaf_scores, leaf_totals = _softmax_terms(
            gated @ w["second"], self._leaf_priors.take(branch_idx, axis=0)
        )
        branch_idx, leaf_idx = branch_idx + row_starts, leaf_idx + row_starts
        probabilities = (
            self._share_of_leaf.take(targets)
            * branch_scores.take(branch_idx)
            * leaf_scores.take(leaf_idx)
        )
        probabilities = (
            probabilities / branch_totals.ravel() / leaf_totals.ravel()
            + _UNDERFLOW_THRESHOLD
        )

        def backward(is_scored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Compute gradients. Overwrites the forward pass's arrays, so call it only once."""
            loss_mask = is_scored.astype(weights.dtype)
            branch_one_hot = np.zeros_like(branch_scores)
            branch_one_hot.ravel()[branch_idx] = loss_mask
            d_branch = np.multiply(
                branch_scores, loss_mask[:, None] / branch_totals, out=branch_scores
            )
            d_leaf = np.multiply(
                leaf_scores, loss_mask[:, None] / leaf_totals, out=leaf_scores
            )
            d_branch.ravel()[branch_idx] -= loss_mask
            d_leaf.ravel()[leaf_idx] -= loss_mask

            transposed = {name: w[name].T.copy() for name in _PROJECTIONS}
            d_gated = d_leaf @ transposed["second"]
            d_state = d_branch @ transposed["first"]
            d_state += np.multiply(gates, d_gated, out=gates)
            d_gated *= state
            output_gradients = [
                state.T @ d_branch,
                branch_one_hot.T @ d_gated,
                gated.T @ d_leaf,
            ]

            d_hidden = d_state @ transposed["contract"]
            d_hidden *= hidden > 0
            hidden_gradients = [attended.T @ d_hidden, hidden.T @ d_state]
            d_state += d_hidden @ transposed["expand"]
            value_gradient = context.T @ d_state

            d_context = (d_state @ transposed["value"]).reshape(by_window)
            d_inputs = attention.mT @ d_context
            d_context *= math.log(2)
            d_logits = d_context @ keys
            d_context *= context.reshape(by_window)
            d_logits -= _sum_last_axis(d_context)
            d_logits *= attention
            d_inputs += d_logits.mT @ queries
            d_queries = (d_logits @ inputs).reshape(by_target)
            d_state += d_queries @ transposed["query"]
            d_inputs[:, shape.overlap :] += d_state.reshape(by_window)
            gradients = [
                query_inputs.T @ d_queries / shape.width,
                value_gradient,
                np.bincount(self._distances.ravel(), d_logits.sum(axis=0).ravel()),
                *hidden_gradients,
                *output_gradients,
            ]
            return np.concatenate(gradients, None, dtype=weights.dtype), d_inputs

        return probabilities, backward

    def _named(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        parts = zip(self._layout.items(), self._offsets, self._offsets[1:])
        return {
            name: weights[start:stop].reshape(shape)
            for (name, shape), start, stop in parts
        }


class Trainer:
    """Trains a copy of the weights, using Adam for dense ones and sparse RMSprop for embeddings."""

    def __init__(
        self, model: AttentionModel, weights: np.ndarray, learning_rate: float
    ) -> None:
        self.model = model
        self.weights = weights.copy()
        self.learning_rate = learning_rate
        self.steps = self.tokens = 0
        params = model._named(self.weights)
        self._embeddings = params["embeddings"]
        self._query = params["query"].ravel()
        self._dense = self.weights[: -self._embeddings.size]
        self._mean, self._square = np.zeros((2, len(self._dense)), np.float32)
        self._place_of = np.zeros(len(self._embeddings), int)
        self._row_square = np.zeros(len(self._embeddings), np.float32)

    def learn(self, windows: TokenWindows) -> None:
        """Train for one epoch over the shuffled windows."""
        order = np.random.default_rng(self.steps).permutation(len(windows.ids))
        for ids, is_scored in windows.batches(order):
            gradient, d_inputs = self.model.forward(self.weights, ids)[1](is_scored)
            self.steps += 1
            self._mean += (gradient - self._mean) / min(self.steps, 10)
            self._square += (gradient**2 - self._square) / min(self.steps, 100)
            self._dense *= 1 - self.learning_rate * _WEIGHT_DECAY
            self._dense -= (
                self.learning_rate * self._mean / (np.sqrt(self._square) + 1e-3)
            )
            self._query *= _QUERY_NORM / max(
                _QUERY_NORM, math.sqrt(self._query @ self._query)
            )
            self._move_embeddings(ids[:, :-1].ravel(), d_inputs)
        self.tokens += int(windows.is_scored.sum())

    def _move_embeddings(self, ids: np.ndarray, d_inputs: np.ndarray) -> None:
        width = self._embeddings.shape[1]
        rows = np.sort(ids)
        rows = rows[run_start_mask(rows)].astype(int)
        self._place_of[rows] = np.arange(len(rows))
        # Scatter-add cost is per element, so pack pairs of floats as complex numbers.
        pairs = np.zeros((len(rows), width // 2), np.complex64)
        indices = (
            np.arange(pairs.size)
            .reshape(pairs.shape)
            .take(self._place_of.take(ids), axis=0)
        )
        np.add.at(pairs.ravel(), indices.ravel(), d_inputs.view(np.complex64).ravel())
        gradient = pairs.view(np.float32)
        mean_square = 0.99 * self._row_square[rows] + np.vecdot(gradient, gradient) / (
            100 * width
        )
        self._row_square[rows] = mean_square
        gradient *= (self.learning_rate / (np.sqrt(mean_square) + 1e-2))[:, None]
        decay_factor = 1 - self.learning_rate * _WEIGHT_DECAY
        updated = decay_factor * self._embeddings.take(rows, axis=0) - gradient
        updated /= np.sqrt(np.maximum(np.vecdot(updated, updated) / width, 1))[:, None]
        self._embeddings[rows] = updated


def _sum_last_axis(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis; on short rows a matmul is several times faster than ``sum``."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones(width, values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _softmax_terms(
    logits: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the numerators and denominators of a base-2 softmax. A zero prior masks an entry.

    Row maxima are slow to compute, so they are subtracted only when float32 stability requires it.
    """
    numerators = np.exp2(logits)
    numerators *= prior
    totals = _sum_last_axis(numerators)
    if (
        not 1e-20
        < np.minimum.reduce(totals, None)
        <= np.maximum.reduce(totals, None)
        < 1e18
    ):
        row_max = np.where(prior > 0, logits, -np.inf).max(axis=-1, keepdims=True)
        numerators = np.exp2((logits - row_max).clip(-100, 0)) * prior
        totals = _sum_last_axis(numerators)
    return numerators, totals


def _balanced_bins(masses: np.ndarray, num_bins: int) -> np.ndarray:
    """Assign items to bins of about equal mass, heaviest first, so heavy items get their own."""
    order = np.argsort(-masses, kind="stable")
    cumulative = np.append(0, np.cumsum(masses[order]))
    bins = np.full(len(masses), num_bins - 1)
    start = 0
    for bin_id in range(num_bins - 1):
        target = cumulative[start] + (cumulative[-1] - cumulative[start]) / (
            num_bins - bin_id
        )
        stop = min(
            max(start + 1, np.searchsorted(cumulative, target, "right") - 1),
            len(masses),
        )
        bins[order[start:stop]], start = bin_id, stop
    return bins
