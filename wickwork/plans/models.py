"""Train, evaluate, save and apply the supervised models.

Every training run saves its model under ``<warehouse>/models`` and adds a row to ``model_runs``
with its evaluation metric on the holdout set. Scoring jobs have no holdout set: they use a model
trained on all labelled rows, and retrain when more rows become available.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, max_by

from wickwork.functions.text import normalize_tag
from wickwork.functions.times import timestamp_literal
from wickwork.learning.learners import (
    Learner,
    TitleSentiment,
    TitleTopic,
    WinProbability,
)
from wickwork.operators import trades
from wickwork.plans.common import (
    HOLDOUT_START,
    read_articles,
    read_baskets,
    read_trades,
)
from wickwork.sources import pages, tables
from wickwork.sources.folders import Folder, materialize
from wickwork.sources.literal import create_literal_df
from wickwork.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def predict_win_probability(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    cut: str = HOLDOUT_START,
) -> DataFrame:
    """Train on trades closed before ``cut`` and predict the win probability of later trades."""
    store = Warehouse(spark, source, warehouse)
    period = trades.holdout_period(cut)
    examples = read_baskets(store).of(read_trades(store).filter(period.isNotNull()))
    label = col("won").cast("double")
    predictions = _fit_and_predict(
        store, WinProbability(), examples, "prediction_id", label, period == "train"
    )
    return predictions.select(
        "prediction_id",
        col("label").cast("boolean").alias("won"),
        col("predicted").alias("win_probability"),
    )


def learn_title_sentiment(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    cut: str = HOLDOUT_START,
) -> DataFrame:
    """Train on the stored sentiment of titles before ``cut`` and predict it for later titles."""
    store = Warehouse(spark, source, warehouse)
    label = col("sentiment_score")
    is_training = col("created_date") < timestamp_literal(cut)
    predictions = _fit_and_predict(
        store, TitleSentiment(), read_articles(store), "news_id", label, is_training
    )
    return predictions.toDF("news_id", "stored_score", "predicted_score")


def learn_news_tags(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    cut: str = HOLDOUT_START,
) -> DataFrame:
    """Train on tagged titles before ``cut`` and predict topics for all later or untagged titles."""
    store = Warehouse(spark, source, warehouse)
    label = normalize_tag("tag_name")
    is_training = label.isNotNull() & (col("created_date") < timestamp_literal(cut))
    predictions = _fit_and_predict(
        store, TitleTopic(), read_articles(store), "news_id", label, is_training
    )
    return predictions.toDF("news_id", "stored_tag", "predicted_tag")


def score_news_with_model(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score the title of every crawled page with a saved sentiment model.

    If ``model_path`` is omitted, use a model trained on all scores in the article table.
    """
    store = Warehouse(spark, source, warehouse)
    learner = TitleSentiment()
    if model_path is None:
        model_path = _get_or_train_full_model(
            store, learner, read_articles(store), "news_id", "sentiment_score"
        )
    articles = pages.parse_pages(store.read(tables.PAGES)).filter(isnotnull("title"))
    predictions = _predict_with_saved_model(
        learner, model_path, articles, ["page_id", "url", "title"]
    )
    return predictions.withColumnRenamed("predicted", "sentiment_score")


def score_open_signals(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Predict each pending signal's win probability using a model trained on all closed trades."""
    store = Warehouse(spark, source, warehouse)
    learner = WinProbability()
    baskets = read_baskets(store)
    model_path = _get_or_train_full_model(
        store, learner, baskets.of(read_trades(store)), "prediction_id", "won"
    )
    pending = trades.get_signals_awaiting_result(
        store.read(tables.PREDICTIONS), store.read(tables.RESULTS)
    )
    signals = baskets.of(pending.filter(trades.can_be_settled()))
    predictions = _predict_with_saved_model(
        learner, model_path, signals, ["prediction_id"]
    )
    return predictions.withColumnRenamed("predicted", "win_probability")


def _fit_and_predict(
    store: Warehouse,
    learner: Learner,
    df: DataFrame,
    key: str,
    label: Column,
    teaches: Column,
) -> DataFrame:
    """Fit on the rows where ``teaches`` is true; return key, label and prediction for the rest."""
    columns = {"label": label, "teaches": teaches, **learner.inputs()}
    examples = materialize(df.withColumns(columns).select(key, *columns))
    train_df = examples.filter("teaches")
    test_df = examples.filter(~col("teaches"))

    model = model_path = None
    if train_count := train_df.count():
        folder = store.folder / "models" / learner.name / uuid.uuid4().hex
        model = learner.fit(train_df, train_count, folder)
        model_path = folder.path

    predictions = materialize(learner.predict(model, test_df.drop("teaches")))
    holdout_df = predictions.filter(isnotnull("label"))
    holdout_count = holdout_df.count()
    metric_value = learner.quality(holdout_df) if holdout_count else None
    log.info(
        "%s: %s %s on %d rows",
        learner.name,
        learner.measure,
        metric_value,
        holdout_count,
    )

    run = (
        learner.name,
        model_path,
        train_count,
        holdout_count,
        learner.measure,
        metric_value,
        None,
    )
    runs = create_literal_df(store.spark, [run], tables.MODEL_RUNS.schema)
    store.table(tables.MODEL_RUNS).append(runs.drop("created_at"))
    return predictions


def _predict_with_saved_model(
    learner: Learner,
    model_path: str | None,
    df: DataFrame,
    passthrough_columns: list[str],
) -> DataFrame:
    inputs = (value.alias(name) for name, value in learner.inputs().items())
    model = learner.load(Folder(df.sparkSession, model_path)) if model_path else None
    return learner.predict(model, df.select(*passthrough_columns, *inputs))


def _get_or_train_full_model(
    store: Warehouse, learner: Learner, df: DataFrame, key: str, label: str
) -> str | None:
    """Return the path of a model trained on as many rows as ``df`` has, or None if ``df`` is empty."""
    is_current = (col("model") == learner.name) & (col("training_rows") == df.count())
    if store.read(tables.MODEL_RUNS).filter(is_current).isEmpty():
        _fit_and_predict(
            store, learner, df, key, col(label).cast("double"), teaches=lit(True)
        )
    runs = store.read(tables.MODEL_RUNS).filter(is_current)
    return runs.agg(max_by("path", "created_at")).first()[0]
