from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
    split_into_words,
)
from wickwork.llm import jobs, quality
from wickwork.llm.fitting import draw_sample, is_held_out
from wickwork.sources.literal import create_literal_df

LABELS_SCHEMA = "doc_id long, quality int"


def reference_metrics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_edge_case_metrics_match_reference_and_only_heuristics_apply_without_labels(
    spark,
):
    nine_words = "a b c d e f g h i "
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n a\na\n \n \na\r\na",
        "<#> *$% &|",
        "go " * 8,
        "go " * 9,
        nine_words,
        nine_words,
    ]
    texts += [
        nine_words + generate_text(1, num_words) + " " + nine_words
        for num_words in (41, 42)
    ]
    texts += [
        generate_text(2, 19),
        generate_text(2, 20),
        generate_text(3, 250_000) + "\n" + generate_text(3, 500),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(4, 30)),
        *[(1, generate_text(5, 30))] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "quality")

    model = quality.train(docs_df, create_literal_df(spark, [], LABELS_SCHEMA))
    expected_metrics = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    scored_df = quality.score_quality(docs_df, model, keep=["doc_id"])
    assert to_sorted_tuples(scored_df) == to_sorted_tuples(
        [(*row, not row[-1], 0.5) for row in expected_metrics]
    )
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        sum(not row[-1] for row in expected_metrics),
    )
    assert quality.score_quality(documents(spark, []), model).isEmpty()


def test_held_out_labels_are_predicted_with_calibrated_probabilities(spark, data_dir):
    docs_df, labels_df = (
        jobs.read_table(spark, data_dir / "sf0.1", name)
        for name in ("documents", "labels")
    )
    model = quality.train(docs_df, labels_df.where(~is_held_out(5)))
    held_out_df = (
        labels_df.where(is_held_out(5))
        .withColumnRenamed("quality", "good")
        .join(docs_df, "doc_id")
    )
    predictions = (
        quality.score_quality(held_out_df, model, keep=["good"])
        .where("n_words >= 20")
        .toPandas()
    )
    assert (predictions.kept == predictions.good).mean() > 0.95
    assert ((predictions.quality - predictions.good) ** 2).mean() < 0.03
    assert predictions.quality.mean() == pytest.approx(
        predictions.good.mean(), abs=0.02
    )


def test_sample_is_bounded_balanced_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark, [(n, f"{n:010}") for n in [*range(200), 7, 7]] + [(None, "no id")]
    )
    labels = [(n, int(n >= 20)) for n in range(100)] + [(5, 0), (None, 1), (999, 1)]
    labels += [(150, None), (151, 2), (152, 0), (152, 1)]
    sample = draw_sample(
        docs_df, create_literal_df(spark, labels, LABELS_SCHEMA), "quality", 100, 600
    )
    assert np.bincount(sample.labels).tolist() == [20, 30]
    assert np.bincount(sample.labels, sample.weights) == pytest.approx([0.2, 0.8])
    assert [
        int(text) >= 20 for text in sample.texts.to_pylist()
    ] == sample.labels.tolist()
