from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    START,
    make_article,
    column,
    collect_records,
    result,
    signal,
    run_reference_query,
    write_source,
)
from wickwork.plans import models
from wickwork.sources import tables
from wickwork.sources.warehouse import Warehouse

AFTER_CUTOFF = 400


def get_single_run(spark, source, warehouse):
    (run,) = collect_records(
        Warehouse(spark, source, warehouse).read(tables.MODEL_RUNS)
    )
    return run


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.55), ("sf0.1", 0.60)])
def test_win_probability_meets_minimum_holdout_auc(
    spark, data_dir, warehouse, scale, least_area
):
    source = str(data_dir / scale)
    predictions = pd.DataFrame(
        collect_records(models.predict_win_probability(spark, source, warehouse))
    )
    ranks = predictions.win_probability.rank()
    wins = predictions.won.sum()
    auc = (ranks[predictions.won].sum() - wins * (wins + 1) / 2) / (
        wins * (len(predictions) - wins)
    )
    assert auc >= least_area and predictions.win_probability.between(0, 1).all()
    assert get_single_run(spark, source, warehouse)["value"] == pytest.approx(
        auc, abs=0.002
    )

    probabilities = column(
        models.score_open_signals(spark, source, warehouse), "win_probability"
    )
    assert 0 < probabilities[0] < probabilities[-1] < 1


def test_title_sentiment_model_is_trained_saved_and_reused(spark, data_dir, warehouse):
    source = str(data_dir / "sf0.01")
    predictions = pd.DataFrame(
        collect_records(models.learn_title_sentiment(spark, source, warehouse))
    )
    mse = np.mean((predictions.predicted_score - predictions.stored_score) ** 2)
    assert mse <= 0.4 * predictions.stored_score.var(ddof=0)
    assert predictions.predicted_score.between(-1, 1).all()
    assert get_single_run(spark, source, warehouse)["value"] == pytest.approx(mse)

    scored = pd.DataFrame(
        collect_records(models.score_news_with_model(spark, source, warehouse))
    )
    assert len(scored) == run_reference_query(source, "extract_articles").num_rows
    assert scored.sentiment_score.min() < -0.3 and scored.sentiment_score.max() > 0.3
    models.score_news_with_model(spark, source, warehouse)
    runs_df = Warehouse(spark, source, warehouse).read(tables.MODEL_RUNS)
    assert column(runs_df, "training_rows") == [1500 - len(predictions), 1500]


def test_scoring_jobs_train_on_rows_regardless_of_date(spark, tmp_path):
    hours = range(AFTER_CUTOFF, AFTER_CUTOFF + 40)
    source = write_source(
        tmp_path,
        news_fact=[
            make_article(["down", "up"][hour % 2], hour, hour % 2 - 0.5)
            for hour in hours
        ],
        news_pages=[
            {
                "url": "https://a.example",
                "html": "<title>up</title>",
                "fetched_at": START,
            }
        ],
        fact_prediction=list(map(signal, hours)),
        fact_prediction_result=[
            result(n, n % 10 - 0.5, hours[-1]) for n in range(1, 40)
        ],
    )
    assert (
        column(models.score_news_with_model(spark, source), "sentiment_score")[0] > 0.2
    )
    assert column(models.score_open_signals(spark, source), "win_probability")[0] > 0.8


def test_topic_classifier_supports_many_classes(spark, tmp_path):
    tags = ["".join(letters) for letters in itertools.product("abcdefg", repeat=3)]
    rows = [
        make_article(f"on {tag}", hour, tag_name=tag)
        for tag in tags
        for hour in (0, AFTER_CUTOFF)
    ]
    predictions_df = models.learn_news_tags(
        spark, write_source(tmp_path, news_fact=rows)
    )
    assert column(predictions_df, "predicted_tag", "stored_tag") == tags


@pytest.mark.parametrize(
    ("scale", "least_accuracy"), [("sf0.01", 0.45), ("sf0.1", 0.70)]
)
def test_topic_classifier_meets_minimum_accuracy(
    spark, data_dir, warehouse, scale, least_accuracy
):
    source = str(data_dir / scale)
    predictions = pd.DataFrame(
        collect_records(models.learn_news_tags(spark, source, warehouse))
    )
    accuracy = (predictions.predicted_tag == predictions.stored_tag)[
        predictions.stored_tag.notna()
    ].mean()
    assert accuracy >= least_accuracy and predictions.predicted_tag.notna().all()
    assert get_single_run(spark, source, warehouse)["value"] == pytest.approx(accuracy)


def test_predictions_are_neutral_without_training_data(spark, tmp_path):
    source = write_source(
        tmp_path,
        news_fact=[make_article("new", AFTER_CUTOFF, 0.9, tag_name="Policy")],
        fact_prediction=[signal(AFTER_CUTOFF), signal(0)],
        fact_prediction_result=[
            result(1, 1.0, AFTER_CUTOFF),
            result(2, 1.0, AFTER_CUTOFF),
        ],
    )
    assert column(models.predict_win_probability(spark, source), "win_probability") == [
        0.5
    ]
    assert column(models.learn_title_sentiment(spark, source), "predicted_score") == [0]
    assert column(models.learn_news_tags(spark, source), "predicted_tag") == [None]


def test_models_train_on_single_row(spark, tmp_path):
    source = write_source(
        tmp_path,
        news_fact=[
            make_article("", 0, 3.0, tag_name=" Policy"),
            make_article("unseen", AFTER_CUTOFF),
        ],
        fact_prediction=[signal(0, entry=None), signal(AFTER_CUTOFF, stop=100.0)],
        fact_prediction_result=[result(1, -1.0, 1), result(2, 1.0, AFTER_CUTOFF)],
    )
    assert (
        0
        <= column(models.predict_win_probability(spark, source), "win_probability")[0]
        < 0.5
    )
    assert column(models.learn_title_sentiment(spark, source), "predicted_score") == [1]
    assert column(models.learn_news_tags(spark, source), "predicted_tag") == ["policy"]


def test_predictions_ignore_holdout_labels_and_letter_case(spark, tmp_path):
    scores = {"up": 0.8, "down": -0.8}
    train_rows = [
        make_article(title, hour, scores[title])
        for hour in range(20)
        for title in scores
    ]
    holdout_rows = [
        make_article("Up!", AFTER_CUTOFF, -1.0),
        make_article("UP!", AFTER_CUTOFF, 1.0),
    ]
    predictions_df = models.learn_title_sentiment(
        spark, write_source(tmp_path, news_fact=train_rows + holdout_rows)
    )
    first, second = column(predictions_df, "predicted_score")
    assert first == second > 0.3
