"""Supervised models for signal win probability, title sentiment and title topic."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    isnull,
    lit,
    log,
    log1p,
    size,
    transform,
)

from wickwork.functions.columns import clamp
from wickwork.functions.text import tokens
from wickwork.operators.rows import first_per_key, join_lookup
from wickwork.operators.trades import direction
from wickwork.sources.folders import Folder, materialize

Model = PipelineModel | DataFrame


class Learner(ABC):
    """Base class for models that train on the ``label`` column and add a ``predicted`` column."""

    name: str
    measure: str

    @abstractmethod
    def inputs(self) -> dict[str, Column]:
        """Return the feature expressions by name. The model may use no other features."""

    @abstractmethod
    def fit(self, train_df: DataFrame, row_count: int, folder: Folder) -> Model:
        """Train on a non-empty DataFrame and save the model to the new ``folder``."""

    @abstractmethod
    def load(self, folder: Folder) -> Model: ...

    @abstractmethod
    def apply(self, model: Model, df: DataFrame) -> DataFrame: ...

    @abstractmethod
    def untrained_prediction(self) -> Column: ...

    @abstractmethod
    def quality(self, predictions: DataFrame) -> float:
        """Compute the ``measure`` metric over rows that have both a label and a prediction."""

    def predict(self, model: Model | None, df: DataFrame) -> DataFrame:
        """Replace the ``inputs`` columns of ``df`` with ``predicted``."""
        passthrough_columns = [name for name in df.columns if name not in self.inputs()]
        if model is None:
            return df.select(
                *passthrough_columns, self.untrained_prediction().alias("predicted")
            )
        return self.apply(model, df).select(*passthrough_columns, "predicted")


class PipelineLearner(Learner):
    """A learner whose model is an MLlib pipeline."""

    @abstractmethod
    def pipeline(self, row_count: int) -> Pipeline: ...

    @abstractmethod
    def prediction(self) -> Column:
        """Derive the prediction from the fitted pipeline's output columns."""

    def fit(self, train_df: DataFrame, row_count: int, folder: Folder) -> PipelineModel:
        model = self.pipeline(row_count).fit(train_df)
        model.save(folder.path)
        return model

    def load(self, folder: Folder) -> PipelineModel:
        return PipelineModel.load(folder.path)

    def apply(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("predicted", self.prediction())


class WinProbability(PipelineLearner):
    """Logistic regression on a signal's ``basket``, market score and exit levels."""

    name = "win_probability"
    measure = "area_under_roc"

    def inputs(self) -> dict[str, Column]:
        reward = F.abs(col("take_profit_price") - col("entry_price"))
        risk = F.abs(col("stop_loss_price") - col("entry_price"))
        # For a random walk, the odds of hitting take-profit before stop-loss are risk / reward.
        fair_log_odds = coalesce(log(risk) - log(reward), lit(0.0))
        return {
            "terms": transform(
                "basket", lambda code: concat_ws(" ", "signal_type", code)
            ),
            "fair_log_odds": 4 * clamp(fair_log_odds, -2, 2),
            "backing": clamp(direction() * col("market_score"), -10, 10),
        }

    def pipeline(self, row_count: int) -> Pipeline:
        return Pipeline(
            stages=[
                HashingTF(inputCol="terms", outputCol="fired", numFeatures=2**14),
                VectorAssembler(
                    inputCols=["fired", "fair_log_odds", "backing"],
                    outputCol="features",
                ),
                LogisticRegression(
                    regParam=20 / row_count, standardization=False, maxIter=30
                ),
            ]
        )

    def prediction(self) -> Column:
        return vector_to_array(col("probability"))[1]

    def untrained_prediction(self) -> Column:
        return lit(0.5)

    def quality(self, predictions: DataFrame) -> float:
        return BinaryClassificationEvaluator(rawPredictionCol="predicted").evaluate(
            predictions
        )


class TitleSentiment(PipelineLearner):
    """Ridge regression on the words of a ``title``."""

    name = "title_sentiment"
    measure = "mean_squared_error"

    def inputs(self) -> dict[str, Column]:
        return {"words": tokens("title")}

    def pipeline(self, row_count: int) -> Pipeline:
        ridge = LinearRegression(
            regParam=5 / row_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=25,
            tol=1e-4,
        )
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=2**16, binary=True
        )
        return Pipeline(stages=[hashing_tf, ridge])

    def prediction(self) -> Column:
        return clamp(col("prediction"), -1, 1)

    def untrained_prediction(self) -> Column:
        return lit(0.0)

    def quality(self, predictions: DataFrame) -> float:
        return predictions.agg(avg((col("predicted") - col("label")) ** 2)).first()[0]


class TitleTopic(Learner):
    """Complement naive Bayes (Rennie et al., 2003) on the words of a ``title``.

    Sites use free-form tags, so the model is a table with one row per observed word-topic pair,
    and titles are scored with a join. Titles with no known words get the most frequent topic.
    """

    name = "title_topic"
    measure = "accuracy"
    smoothing = 0.5

    def inputs(self) -> dict[str, Column]:
        return {"words": array_distinct(tokens("title"))}

    def fit(self, train_df: DataFrame, row_count: int, folder: Folder) -> DataFrame:
        pairs = train_df.select(
            col("label").alias("topic"), explode("words").alias("word")
        )
        counts = materialize(pairs.groupBy("topic", "word").count())
        word_totals, topic_totals = (
            materialize(counts.groupBy(name).agg(F.sum("count").alias(f"of_{name}")))
            for name in ("word", "topic")
        )
        (total,) = word_totals.agg(F.sum(col("of_word") + self.smoothing)).first()
        counts = join_lookup(counts, topic_totals, ["topic"], spread_by="word")
        counts = join_lookup(counts, word_totals, ["word"], spread_by="topic")

        # A word's weight for a topic reflects how much rarer it is in all other topics. Integer
        # weights make the sums order-independent, so identical titles get identical predictions.
        smoothed_count = col("of_word") + self.smoothing
        weight = (1e9 * log(smoothed_count / (smoothed_count - col("count")))).cast(
            "long"
        )
        per_word_penalty = (1e9 * log1p(-col("of_topic") / total)).cast("long")
        weights = counts.select("word", "topic", weight, per_word_penalty)
        fallback_topic = (
            train_df.groupBy("label").count().orderBy(desc("count"), "label").limit(1)
        )
        model = weights.union(fallback_topic.selectExpr("NULL", "label", "0", "0"))
        folder.write(model.toDF("word", "topic", "weight", "per_word"))
        return self.load(folder)

    def load(self, folder: Folder) -> DataFrame:
        return folder.spark.read.parquet(folder.path)

    def apply(self, model: DataFrame, df: DataFrame) -> DataFrame:
        words = df.select(
            "news_id", size("words").alias("length"), explode("words").alias("word")
        )
        scores = join_lookup(words, model, ["word"], "news_id").groupBy(
            "news_id", "topic"
        )
        scores = scores.agg(
            (F.sum("weight") + F.max("length") * F.max("per_word")).alias("score")
        )
        top_topics = first_per_key(scores, ["news_id"], desc("score"), "topic")
        fallback_topic = lit(model.filter(isnull("word")).first().topic)
        return df.join(top_topics, "news_id", "left").withColumn(
            "predicted", coalesce("topic", fallback_topic)
        )

    def untrained_prediction(self) -> Column:
        return lit(None).cast("string")

    def quality(self, predictions: DataFrame) -> float:
        return predictions.agg(
            avg((col("predicted") == col("label")).cast("int"))
        ).first()[0]
