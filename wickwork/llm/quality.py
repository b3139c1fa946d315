"""Document quality scoring with two heuristic rules and a calibrated classifier.

The model is a logistic regression on hashed word and character n-grams. Platt scaling on a held-out
labelled set converts its margin to a probability, and documents are filtered by fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickwork.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    dictionary_encode,
    flatten_bytes,
    flatten,
    offsets_to_row_indices,
    row_sums,
    split_words,
    hash_strings,
)
from wickwork.llm.fitting import (
    TrainingSample,
    draw_sample,
    log_loss,
    minimize,
    sigmoid,
)
from wickwork.llm.frames import (
    Columns,
    slice_batches,
    sanitize_text,
    with_computed_columns,
)

# Characters that are rare in prose and common in markup and junk.
SYMBOLS = b"#*$%&|<>"

_HASH_BITS = 18
_WORD_ORDERS, _CHARACTER_ORDERS = (1, 2), (3, 4)
_CALIBRATION_FOLDS = 4
# Repetition is detected over windows of 2**3 words.
_WINDOW_DOUBLINGS = 3

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, quality double"
)


@dataclass(frozen=True)
class Thresholds:
    least_words: int = 20
    most_repeated_percent: int = 30
    least_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Per-hash-bucket weights and an intercept, with calibration already applied."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self._probabilities(_TextBatch(texts))

    def _probabilities(self, batch: _TextBatch) -> np.ndarray:
        return sigmoid(batch.features().times(self.weights) + self.intercept)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 12 << 20,
    reg_param: float = 1e-5,
) -> QualityModel:
    """Fit a model to ``labels.quality`` on at most ``max_rows`` rows and ``max_bytes`` of text.

    A quarter of the sample is held out for calibration. If either class has fewer than four rows,
    the model predicts the positive class prior for every text, or 0.5 if there are no labels.
    """
    sample = draw_sample(documents, labels, "quality", max_rows, max_bytes)
    if sample.rarer_count < _CALIBRATION_FOLDS:
        return QualityModel(np.zeros(1 << _HASH_BITS, np.float32), sample.prior_logit)
    rank_in_class = np.where(
        sample.labels, np.cumsum(sample.labels), np.cumsum(1 - sample.labels)
    )
    is_holdout = rank_in_class % _CALIBRATION_FOLDS == 0
    weights = _fit_weights(sample[~is_holdout], reg_param)
    slope, intercept = _calibrate(sample[is_holdout], weights)
    return QualityModel((slope * weights).astype(np.float32), float(intercept))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: Thresholds = Thresholds(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add full-text metrics, the probability of high quality (``quality``) and filter flags.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by 8-word windows that occur more than once. ``base_failed`` flags texts with too
    few words or too much repetition. ``kept`` is true if those rules pass and the probability meets
    the threshold.

    Null or empty text gets 0 for all metrics and fails. Each row is scored independently. If given,
    ``keep`` selects the input columns to retain. Output columns replace any with the same name.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        batch = _TextBatch(texts)
        n_words = np.diff(batch.bounds)
        n_repeat_words = batch.repeated_words()
        base_failed = n_words < thresholds.least_words
        base_failed |= 100 * n_repeat_words > thresholds.most_repeated_percent * n_words
        quality = broadcast_model.value._probabilities(batch)
        passes_filter = ~base_failed & (quality >= thresholds.least_probability)
        counts = batch.word_characters(), batch.symbols(), batch.duplicate_lines()
        return [n_words, *counts, n_repeat_words, base_failed, passes_filter, quality]

    return with_computed_columns(
        documents, sanitize_text(), score_batch, _RESULT_SCHEMA, keep
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, unchanged."""
    packed_df = documents.selectExpr("text", "struct(*) AS row")
    return (
        score_quality(packed_df, model, thresholds, keep=["row"])
        .filter("kept")
        .select("row.*")
    )


@dataclass(frozen=True)
class _FeatureMatrix:
    """A sparse CSR matrix with a row per text and a column per hash bucket."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(
            weights.take(self.buckets) * self.values, self.bounds, np.float64
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        terms = row_values.repeat(np.diff(self.bounds)) * self.values
        return np.bincount(self.buckets, terms, 1 << _HASH_BITS)


class _TextBatch:
    """A batch of texts, split into words once and reused for all metrics."""

    def __init__(self, strings: pa.Array) -> None:
        self.strings = strings
        words, self.bounds = split_words(strings)
        self.vocabulary, self.codes = dictionary_encode(words)

    def word_characters(self) -> np.ndarray:
        lengths = pc.utf8_length(self.vocabulary).to_numpy()
        return row_sums(lengths[self.codes], self.bounds, np.int64)

    def symbols(self) -> np.ndarray:
        data, offsets = flatten_bytes(self.strings)
        is_symbol = np.isin(np.arange(256), list(SYMBOLS))
        return np.diff(np.searchsorted(np.flatnonzero(is_symbol.take(data)), offsets))

    def duplicate_lines(self) -> np.ndarray:
        lines, offsets = flatten(pc.split_pattern(self.strings, "\n"))
        has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
        keys = np.sort(
            (offsets_to_row_indices(offsets) << 32 | dictionary_encode(lines)[1])[
                has_word
            ]
        )
        return np.bincount(
            keys[~run_start_mask(keys)] >> 32, minlength=len(self.strings)
        )

    def repeated_words(self) -> np.ndarray:
        """Count the words covered by repeated windows in each text.

        A window can repeat only if both halves do, so window ids are built by prefix doubling.
        """
        row_indices = offsets_to_row_indices(self.bounds)
        n_words = len(self.codes)
        window_ids = _label_duplicate_keys(
            row_indices << 32 | self.codes, np.arange(n_words), n_words
        )
        for half in 2 ** np.arange(_WINDOW_DOUBLINGS):
            in_same_text = row_indices[:-half] == row_indices[half:]
            starts = np.flatnonzero(
                in_same_text & (window_ids[:-half] > 0) & (window_ids[half:] > 0)
            )
            window_ids = _label_duplicate_keys(
                window_ids[starts] << 32 | window_ids[starts + half], starts, n_words
            )
        is_covered = np.zeros(n_words, bool)
        is_covered[
            np.flatnonzero(window_ids)[:, None] + np.arange(2**_WINDOW_DOUBLINGS)
        ] = True
        return row_sums(is_covered, self.bounds, np.int64)

    def features(self) -> _FeatureMatrix:
        """Return the square roots of hashed n-gram relative frequencies (unit L2 norm per row)."""
        data, _ = flatten_bytes(self.strings)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        char_offsets = lengths_to_offsets(pc.utf8_length(self.strings).to_numpy())
        word_hashes = hash_strings(self.vocabulary).astype(np.uint32)[self.codes]

        base_keys = np.arange(len(self.strings) + 1) << _HASH_BITS
        base_keys = base_keys.astype(np.uint32 if base_keys[-1] < 2**32 else np.int64)
        keys = np.concatenate(
            _ngram_keys(word_hashes, self.bounds, _WORD_ORDERS, base_keys)
            + _ngram_keys(code_points, char_offsets, _CHARACTER_ORDERS, base_keys)
        )
        keys.sort()
        starts = np.flatnonzero(run_start_mask(keys))
        ngram_offsets = np.searchsorted(keys, base_keys)
        row_offsets = np.searchsorted(starts, ngram_offsets)
        counts = np.diff(starts, append=len(keys)).astype(np.float32)
        totals = np.diff(ngram_offsets).astype(np.float32).repeat(np.diff(row_offsets))
        return _FeatureMatrix(
            row_offsets, keys[starts] & (1 << _HASH_BITS) - 1, np.sqrt(counts / totals)
        )


def _label_duplicate_keys(
    keys: np.ndarray, positions: np.ndarray, size: int
) -> np.ndarray:
    """Return ``size`` group ids: positions with equal keys share a positive id, the rest get 0."""
    _, codes = dictionary_encode(pa.array(keys))
    group_ids = np.zeros(size, np.int64)
    group_ids[positions] = (codes + 1) * (np.bincount(codes)[codes] > 1)
    return group_ids


def _ngram_keys(
    tokens: np.ndarray,
    offsets: np.ndarray,
    orders: Sequence[int],
    base_keys: np.ndarray,
) -> list[np.ndarray]:
    """Return keys (text base key + hash bucket) for each order, skipping n-grams that span texts."""
    text_keys = base_keys[:-1].repeat(np.diff(offsets))
    hashes = np.zeros_like(tokens)
    keys = []
    for order in range(1, max(orders) + 1):
        last_tokens = tokens[order - 1 :]
        hashes = (hashes[: len(last_tokens)] ^ last_tokens) * np.uint32(0x9E3779B1)
        if order in orders:
            in_same_text = text_keys[: len(last_tokens)] == text_keys[order - 1 :]
            keys.append(
                (text_keys[: len(last_tokens)] | hashes >> (32 - _HASH_BITS))[
                    in_same_text
                ]
            )
    return keys


def _feature_blocks(sample: TrainingSample) -> list[_FeatureMatrix]:
    batches = slice_batches([pa.record_batch([sample.texts], ["text"])], "text")
    return [_TextBatch(batch["text"]).features() for batch in batches]


def _fit_weights(sample: TrainingSample, reg_param: float) -> np.ndarray:
    """Fit L2-regularized logistic regression. Drops the intercept, which calibration refits."""
    blocks = _feature_blocks(sample)
    block_ends = np.cumsum([len(block.bounds) - 1 for block in blocks])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = np.concatenate([block.times(weights) for block in blocks]) + params[-1]
        loss, logit_grads = log_loss(logits, sample.labels, sample.weights)
        gradient = sum(
            map(
                _FeatureMatrix.transposed_times,
                blocks,
                np.split(logit_grads, block_ends),
            )
        )
        penalty = reg_param * (weights @ weights) / 2
        return loss + penalty, np.append(
            gradient + reg_param * weights, logit_grads.sum()
        )

    return minimize(
        objective, np.append(np.zeros(1 << _HASH_BITS), sample.prior_logit), 30
    )[:-1]


def _calibrate(sample: TrainingSample, weights: np.ndarray) -> np.ndarray:
    """Fit Platt scaling. Label smoothing keeps the slope and intercept finite on separable data."""
    margins = np.concatenate(
        [block.times(weights) for block in _feature_blocks(sample)]
    )
    n_negative, n_positive = np.bincount(sample.labels)
    targets = np.where(
        sample.labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grads = log_loss(
            params[0] * margins + params[1], targets, sample.weights
        )
        return loss, np.array([logit_grads @ margins, logit_grads.sum()])

    return minimize(objective, np.array([0, sample.prior_logit]), 100)
