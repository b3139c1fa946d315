"""Test jobs that have no SQL equivalent against brute-force results or their invariants."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.support import column, collect_records
from wickwork.learning import clustering, rule_weights
from wickwork.operators import bootstrap
from wickwork.plans import regimes
from wickwork.sources import tables
from wickwork.sources.literal import create_literal_df
from wickwork.sources.warehouse import Warehouse

POINTS_SCHEMA = "trend_strength double, momentum double, volatility double"


@pytest.fixture(params=["sample", "awkward"])
def source(request, data_dir, awkward_source):
    return awkward_source if request.param == "awkward" else str(data_dir / "sf0.01")


def test_fit_odds_ratios_skips_signal_type_without_losses(spark):
    rows = [("BUY", ["a"], 5, 5), ("SELL", ["a"], 9, 9), ("SELL", [], 100_000, 0)]
    counts_df = create_literal_df(
        spark, rows, "signal_type string, basket array<string>, trades long, wins long"
    )
    assert [
        row["signal_type"]
        for row in collect_records(rule_weights.fit_odds_ratios(counts_df))
    ] == ["SELL"]


def test_bootstrap_bounds_match_naive_resampling(spark):
    rng = np.random.default_rng(5)
    groups = {
        "skewed": rng.lognormal(0, 1.5, 30),
        "one_outlier": np.r_[np.full(39, -1.0), 60.0],
        "large": rng.exponential(2, 8_000) - 1.5,
        "equal": np.full(5_000, 0.1),
        "too_small": np.ones(29),
    }
    values = [(name, float(value)) for name, group in groups.items() for value in group]
    rows = [(prediction_id, *value) for prediction_id, value in enumerate(values)]
    trades_df = create_literal_df(
        spark, rows, "prediction_id long, name string, pnl_pct double"
    )
    intervals = collect_records(
        bootstrap.compute_expectancy_intervals(trades_df, ["name"]), "name"
    )

    assert [row["name"] for row in intervals] == [
        "equal",
        "large",
        "one_outlier",
        "skewed",
    ]
    assert (
        intervals[0]["lower_bound"]
        == intervals[0]["upper_bound"]
        == intervals[0]["expectancy"]
        == 0.1
    )
    assert intervals[0]["standard_error"] == 0
    for row in intervals:
        group = groups[row["name"]]
        std_error = group.std() / math.sqrt(len(group))
        means = [rng.choice(group, len(group)).mean() for _ in range(10_000)]
        assert (row["expectancy"], row["standard_error"]) == pytest.approx(
            (group.mean(), std_error)
        )
        expected_bounds = pytest.approx(
            np.quantile(means, [0.025, 0.975]), abs=0.3 * std_error + 1e-12
        )
        assert [row["lower_bound"], row["upper_bound"]] == expected_bounds

    rerun_df = bootstrap.compute_expectancy_intervals(
        trades_df.repartition(3), ["name"]
    )
    for name in ("lower_bound", "upper_bound"):
        assert column(rerun_df, name, "name") == pytest.approx(
            [row[name] for row in intervals], rel=1e-12
        )


def test_regime_clusters_are_compact_deterministic_and_persisted(
    spark, data_dir, warehouse
):
    source = str(data_dir / "sf0.01")
    sort_columns = ("symbol_id", "interval_id", "open_time")
    rows = collect_records(
        regimes.cluster_regimes(spark, source, warehouse), *sort_columns
    )
    points = np.array(
        [[row[feature] for feature in clustering.FEATURE_COLUMNS] for row in rows]
    )
    labels = np.array([row["regime"] for row in rows])
    centroids = np.array([points[labels == regime].mean(axis=0) for regime in range(5)])

    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.42 * len(points) * points.var(
        axis=0
    ).sum()

    stored_centroids = collect_records(
        Warehouse(spark, source, warehouse).read(tables.REGIME_CENTRES), "regime"
    )
    assert np.array(
        [list(row.values())[1:] for row in stored_centroids]
    ) == pytest.approx(centroids)
    rerun_rows = collect_records(regimes.cluster_regimes(spark, source), *sort_columns)
    assert [row["regime"] for row in rerun_rows] == labels.tolist()


@pytest.mark.parametrize("distinct", [0, 3, 9])
def test_near_duplicate_points_do_not_collapse_clusters(spark, distinct):
    points_df = create_literal_df(
        spark, [(0.5, 0.5, i * 1e-7) for i in range(distinct)] * 2, POINTS_SCHEMA
    )
    regime = clustering.nearest_centre(clustering.fit_centres(points_df, clusters=5))
    assert {row[0] for row in points_df.select(regime).collect()} == set(
        range(min(distinct, 5))
    )
