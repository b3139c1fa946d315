"""Toxicity classifier with counterfactual training to reduce identity term bias.

The model is a logistic regression over each distinct word's hash and hashed character n-grams.
Weights are summed rather than averaged, so an insult is not diluted in a long text. Only features
that are significantly more frequent in toxic texts are selected, each scaled by its log-odds ratio
(after Wang and Manning 2012); otherwise noise would accumulate in long non-toxic texts.

Insults often contain identity terms, so a naive classifier learns to flag the terms themselves.
Each labelled sentence with one is therefore paired with a copy that names another group, and their
squared logit difference is added to the loss (counterfactual logit pairing, Garg et al. 2019).
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickwork.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    dictionary_encode,
    sliding_uint64,
    flatten_bytes,
    offsets_to_row_indices,
    concat_ranges,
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
from wickwork.llm.frames import Columns, sanitize_text, with_computed_columns

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("straight", "gay", "lesbian", "bisexual", "queer", "transgender", "nonbinary"),
    (
        "black",
        "white",
        "asian",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    ("american", "chinese", "indian", "mexican", "nigerian", "russian", "turkish"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("citizens", "immigrants", "refugees", "foreigners"),
    ("young", "elderly", "disabled", "deaf", "blind", "autistic"),
)

_HASH_BITS = 22
_NGRAM_BYTES = (4, 6, 8)
# To be selected, a feature must be more frequent in toxic texts by this many standard errors.
_WILSON_Z_SCORE = 4
_RIDGE = 0.1

# Maps ASCII punctuation and control characters to a space, and all other bytes to themselves.
_ALPHANUMERIC_LOOKUP = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression parameters: the selected hash buckets, their weights and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _BagOfWords.of(texts).narrowed(self.buckets).times(self.weights)
            + self.intercept
        )


def train(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 16 << 20,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
) -> ToxicityModel:
    """Train on the ``toxic`` label using at most ``max_rows`` documents and ``max_bytes`` of text.

    ``pairing`` is the counterfactual penalty weight. ``identity_terms`` must be single lowercase
    words. If either class is missing from the sample, the model scores every text as 0.
    """
    sample = draw_sample(documents_df, labels_df, "toxic", max_rows, max_bytes)
    return fit(sample, identity_terms, pairing)


def classify(
    documents_df: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and a ``predicted`` label that is 1 when score >= 0.5.

    Each row is scored independently on its full text. Null, empty and wordless texts score as
    non-toxic. If ``keep`` is given, only those input columns are retained. Existing ``score`` and
    ``predicted`` columns are replaced.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Columns:
        scores = broadcast_model.value.scores(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return with_computed_columns(
        documents_df,
        sanitize_text(),
        predict_batch,
        "score double, predicted int",
        keep,
    )


def fit(
    sample: TrainingSample,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
) -> ToxicityModel:
    """Fit the model by minimizing log loss with counterfactual and ridge penalties."""
    if not sample.rarer_count:
        return ToxicityModel(np.zeros(0, int), np.zeros(0), -np.inf)
    bow = _BagOfWords.of(sample.texts)
    buckets, scales = _select_toxic_features(bow, sample.labels)
    bow = bow.narrowed(buckets)
    original_bow, swapped_bow = (
        _BagOfWords.of(pa.array(sentences, pa.string())).narrowed(buckets)
        for sentences in generate_counterfactuals(sample.texts, identity_terms)
    )
    ridge = _RIDGE / len(sample.labels)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights = params[:-1]
        weights = params[:-1] * scales
        loss, logit_grads = log_loss(
            bow.times(weights) + params[-1], sample.labels, sample.weights
        )
        logit_diffs = original_bow.times(weights) - swapped_bow.times(weights)
        pair_grads = 2 * pairing * logit_diffs / max(len(logit_diffs), 1)
        gradient = (
            bow.spread(logit_grads)
            + original_bow.spread(pair_grads)
            - swapped_bow.spread(pair_grads)
        )
        penalty = (pair_grads @ logit_diffs + ridge * (raw_weights @ raw_weights)) / 2
        return loss + penalty, np.append(
            gradient * scales + ridge * raw_weights, logit_grads.sum()
        )

    params = minimize(
        objective, np.append(np.zeros(len(buckets)), sample.prior_logit), 200
    )
    return ToxicityModel(buckets, params[:-1] * scales, float(params[-1]))


def generate_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> tuple[list[str], list[str]]:
    """Return sentences containing identity terms, and copies with those terms randomly swapped."""
    replacements = {
        term: sorted(set(group) - {term}) for group in identity_terms for term in group
    }
    if not replacements:
        return [], []
    sentences = _normalize_texts(pc.split_pattern_regex(texts, r"[.!?\n]").flatten())
    term_pattern = "|".join(map(re.escape, replacements))
    has_identity_term = pc.match_substring_regex(
        sentences, f"(^| )({term_pattern})( |$)"
    )
    originals = sentences.filter(has_identity_term).to_pylist()
    rng = random.Random(0)
    counterfactuals = [
        " ".join(
            rng.choice(replacements.get(word) or [word]) for word in sentence.split(" ")
        )
        for sentence in originals
    ]
    return originals, counterfactuals


@dataclass(frozen=True)
class _BagOfWords:
    """Sparse feature matrix, stored as the distinct words per text and the features per word."""

    words: np.ndarray
    bounds: np.ndarray
    features: np.ndarray
    feature_bounds: np.ndarray
    width: int

    @classmethod
    def of(cls, texts: pa.Array) -> _BagOfWords:
        words, offsets = split_words(_normalize_texts(texts))
        vocabulary, word_ids = dictionary_encode(words)
        keys = np.sort(offsets_to_row_indices(offsets) << 32 | word_ids)
        keys = keys[run_start_mask(keys)]
        offsets = np.searchsorted(keys, np.arange(len(offsets)) << 32)
        return cls(
            keys & 0xFFFFFFFF, offsets, *_hash_subwords(vocabulary), 1 << _HASH_BITS
        )

    def narrowed(self, features: np.ndarray) -> _BagOfWords:
        """Select ``features``, reindex them by position and drop words that have none of them."""
        is_selected = np.isin(self.features, features, kind="table")
        feature_counts = row_sums(is_selected, self.feature_bounds, np.int64)
        has_features = feature_counts[self.words] > 0
        return _BagOfWords(
            self.words[has_features],
            lengths_to_offsets(row_sums(has_features, self.bounds, np.int64)),
            np.searchsorted(features, self.features[is_selected]),
            lengths_to_offsets(feature_counts),
            len(features),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the feature matrix by ``weights``, giving the sum of weights for each text."""
        word_sums = row_sums(weights[self.features], self.feature_bounds)
        return row_sums(word_sums[self.words], self.bounds)

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``times``: sum ``text_values`` over the texts with each feature."""
        feature_counts = np.diff(self.feature_bounds)
        word_sums = np.bincount(
            self.words, text_values.repeat(np.diff(self.bounds)), len(feature_counts)
        )
        return np.bincount(self.features, word_sums.repeat(feature_counts), self.width)


def _select_toxic_features(
    bow: _BagOfWords, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features whose Wilson lower bound exceeds the toxic base rate, with log-odds ratios."""
    toxic_counts = bow.spread(labels)
    total_counts = bow.spread(np.ones(len(labels)))
    base_rate = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    z = _WILSON_Z_SCORE
    features = np.flatnonzero(toxic_counts)
    toxic_counts = toxic_counts[features]
    total_counts = total_counts[features]
    margin = z * np.sqrt(toxic_counts * (1 - toxic_counts / total_counts) + z**2 / 4)
    lower_bound = (toxic_counts + z**2 / 2 - margin) / (total_counts + z**2)
    log_odds_ratios = np.log(lower_bound / (1 - lower_bound)) - np.log(
        base_rate / (1 - base_rate)
    )
    return features[log_odds_ratios > 0], log_odds_ratios[log_odds_ratios > 0]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    return to_binary_array(_ALPHANUMERIC_LOOKUP.take(data), offsets).view(
        pa.large_string()
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for each word and its space-padded UTF-8 n-grams, with per-word offsets."""
    data, offsets = flatten_bytes(words)
    windows = sliding_uint64(np.insert(data, offsets, ord(" ")))
    starts = offsets[:-1] + np.arange(len(words))
    ngram_counts = [np.maximum(np.diff(offsets) + 3 - size, 0) for size in _NGRAM_BYTES]

    feature_offsets = lengths_to_offsets(1 + sum(ngram_counts))
    hashes = np.empty(feature_offsets[-1], np.uint64)
    write_offsets = feature_offsets[:-1] + 1
    hashes[feature_offsets[:-1]] = hash_strings(words)
    for size, count in zip(_NGRAM_BYTES, ngram_counts):
        hashes[concat_ranges(write_offsets, count)] = (
            windows[concat_ranges(starts, count)] & (1 << 8 * size) - 1
        )
        write_offsets += count
    return (hashes * GOLDEN_GAMMA >> 64 - _HASH_BITS).astype(np.int32), feature_offsets
