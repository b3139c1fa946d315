"""Market regimes and their effect on signals and trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from wickwork.learning import clustering
from wickwork.operators import regimes
from wickwork.plans.common import read_signals, read_trades
from wickwork.sources import tables
from wickwork.sources.folders import materialize
from wickwork.sources.warehouse import Warehouse


def regime_spells(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find runs of consecutive candles with the same trend and volatility level, per series."""
    return regimes.find_regime_runs(
        Warehouse(spark, source, warehouse).read(tables.CANDLES)
    )


def regime_radar(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Score trend strength, volatility and momentum alignment for each stored signal."""
    store = Warehouse(spark, source, warehouse)
    return regimes.compute_radar_scores(read_signals(store), store.read(tables.CANDLES))


def performance_by_regime(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute win rate and expectancy by market regime at signal time."""
    store = Warehouse(spark, source, warehouse)
    return regimes.performance_by_regime(read_trades(store), store.read(tables.CANDLES))


def indicator_win_rates(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute win rate and expectancy by decile of RSI, ADX and band width at signal time."""
    store = Warehouse(spark, source, warehouse)
    return regimes.performance_by_decile(read_trades(store), store.read(tables.CANDLES))


def cluster_regimes(
    spark: SparkSession, source: str, warehouse: str | None = None, clusters: int = 5
) -> DataFrame:
    """Label each candle's regime by clustering, not fixed thresholds, and store the centroids."""
    store = Warehouse(spark, source, warehouse)
    features_df = materialize(
        clustering.compute_market_features(store.read(tables.CANDLES))
    )
    centroids = clustering.fit_centres(features_df, clusters)
    labelled_df = features_df.withColumn("regime", clustering.nearest_centre(centroids))
    feature_means = (avg(column).alias(column) for column in clustering.FEATURE_COLUMNS)
    store.table(tables.REGIME_CENTRES).overwrite(
        labelled_df.groupBy("regime").agg(*feature_means)
    )
    return labelled_df
