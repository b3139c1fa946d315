"""Bootstrap confidence intervals for a mean, with a bounded resampling cost per group.

Rows are hashed into a fixed number of bins, and the bins are resampled in place of the rows
(Chamandy et al., 2012). A small group has about one row per bin, which is the ordinary bootstrap.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, pmod, var_pop, when, xxhash64

from wickwork.session import ship_package

BINS = 2_048
RESAMPLES = 4_000
SEED = 0

_RESAMPLE_BATCH_SIZE = 100


def compute_expectancy_intervals(
    trades: DataFrame,
    group_keys: Sequence[str],
    confidence: float = 0.95,
    min_trades: int = 30,
) -> DataFrame:
    """Compute mean ``pnl_pct`` per group, with standard error and percentile-bootstrap bounds."""
    ship_package(trades.sparkSession)
    bin_id = pmod(xxhash64("prediction_id"), BINS)
    # Special-case constant bins: averaging equal values would add spurious variance from rounding.
    is_constant = F.min("pnl_pct") == F.max("pnl_pct")
    bins = trades.groupBy(*group_keys, bin_id.alias("slot")).agg(
        F.count("*").alias("size"),
        when(is_constant, F.min("pnl_pct")).otherwise(avg("pnl_pct")).alias("mean"),
        when(is_constant, 0.0).otherwise(var_pop("pnl_pct")).alias("var"),
    )

    def bootstrap_group(key: tuple, group_bins: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(*key, *_bootstrap_interval(group_bins.sort_values("slot"), confidence))]
        )

    stats_ddl = "expectancy double, standard_error double, lower_bound double, upper_bound double"
    schema = f"{trades.select(*group_keys).schema.toDDL()}, trades long, {stats_ddl}"
    group_stats = bins.groupBy(*group_keys).applyInPandas(bootstrap_group, schema)
    return group_stats.where(col("trades") >= min_trades)


def _bootstrap_interval(
    bins: pd.DataFrame, confidence: float
) -> tuple[int, float, float, float, float]:
    sizes, means, variances = (
        bins[name].to_numpy() for name in ("size", "mean", "var")
    )
    count = sizes.sum()
    mean = means[0] + (sizes * (means - means[0])).sum() / count
    residual_sums = sizes * (means - mean)
    sum_of_squares = (sizes * variances + residual_sums * (means - mean)).sum()
    if residual_sums.any():
        # Residuals in a bin cancel or add up by chance; rescale to restore their exact variance.
        residual_sums *= np.sqrt(sum_of_squares / (residual_sums**2).sum())

    rng = np.random.default_rng(SEED)
    mean_deltas = []
    for _ in range(RESAMPLES // _RESAMPLE_BATCH_SIZE):
        indices = rng.integers(len(bins), size=(_RESAMPLE_BATCH_SIZE, len(bins)))
        mean_deltas.append(
            residual_sums[indices].sum(axis=1) / sizes[indices].sum(axis=1)
        )
    lower, upper = mean + np.quantile(
        mean_deltas, [(1 - confidence) / 2, (1 + confidence) / 2]
    )
    return count, mean, np.sqrt(sum_of_squares) / count, lower, upper
