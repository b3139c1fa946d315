"""Rule weights fitted to trade outcomes by L2-regularised logistic regression.

There are few rules, so Newton's method is practical: Spark aggregates the gradient and Hessian over
the baskets for both sides at once, and the fit converges to full precision in a few passes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exp,
    explode,
    lit,
    log1p,
    size,
)

from wickwork.functions.columns import append_null
from wickwork.sources.folders import materialize
from wickwork.sources.literal import create_literal_df

L2_PENALTY = 0.005
CONVERGENCE_TOLERANCE = 1e-6
MAX_ITERATIONS = 100

_ROUNDING_TOLERANCE = 1e-12
_SCHEMA = "signal_type string, metric_code string, trades_with long, odds_ratio double, base_odds double"


class Term(NamedTuple):
    """A model term: a rule on one side, or that side's intercept if ``code`` is None."""

    side: str
    code: str | None


def fit_odds_ratios(basket_counts: DataFrame) -> DataFrame:
    """Fit per-rule odds ratios and baseline odds for each side with both wins and losses."""
    basket_rules = materialize(basket_counts).withColumn(
        "code", explode(append_null("basket"))
    )
    counts = basket_rules.groupBy("signal_type", "code").sum("trades", "wins").collect()
    eligible_sides = {
        side for side, code, total, wins in counts if code is None and 0 < wins < total
    }
    trade_counts = {
        Term(side, code): total
        for side, code, total, _ in counts
        if side in eligible_sides
    }

    terms, odds = sorted(trade_counts, key=str), {}
    if terms:
        penalties = np.array([0 if term.code is None else L2_PENALTY for term in terms])
        weights = _minimise(
            materialize(_build_design_matrix(basket_rules, terms, trade_counts)),
            penalties,
        )
        odds = dict(zip(terms, np.exp(weights).tolist()))
    rows = [
        (*term, trade_counts[term], odds[term], odds[Term(term.side, None)])
        for term in terms
        if term.code is not None
    ]
    return create_literal_df(basket_counts.sparkSession, rows, _SCHEMA)


def _build_design_matrix(
    basket_rules: DataFrame, terms: list[Term], trade_counts: dict[Term, int]
) -> DataFrame:
    """Return each basket's term indices, with trades and wins as fractions of its side's trades."""
    term_lookup = create_literal_df(
        basket_rules.sparkSession,
        [
            (*term, index, trade_counts[Term(term.side, None)])
            for index, term in enumerate(terms)
        ],
        "side string, rule string, number int, side_trades long",
    )
    join_condition = (col("signal_type") == col("side")) & col("code").eqNullSafe(
        col("rule")
    )
    shares = (
        (col(name) / col("side_trades")).alias(name) for name in ("trades", "wins")
    )
    return (
        basket_rules.join(term_lookup, join_condition)
        .groupBy("signal_type", "basket", *shares)
        .agg(collect_list("number").alias("terms"))
        .select("terms", "trades", "wins")
    )


def _minimise(design_matrix: DataFrame, penalties: np.ndarray) -> np.ndarray:
    """Run Newton's method from zero weights, halving any step that increases the loss."""
    weights = np.zeros(len(penalties))
    step = np.zeros(len(penalties))
    best_loss = np.inf
    for _ in range(MAX_ITERATIONS):
        trial_weights = weights + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            design_matrix, trial_weights
        )
        loss += penalties @ trial_weights**2
        if loss > best_loss + _ROUNDING_TOLERANCE:
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        hessian = hessian + np.diag(2 * penalties)
        step = -np.linalg.solve(hessian, gradient + 2 * penalties * weights)
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return weights + step
    raise ArithmeticError(
        f"the rule weights did not converge in {MAX_ITERATIONS} passes"
    )


def _compute_loss_and_derivatives(
    design_matrix: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood, its gradient and its Hessian at ``weights``."""
    weights_array = lit(weights)
    log_odds = aggregate("terms", lit(0.0), lambda acc, term: acc + weights_array[term])
    trades = col("trades")
    wins = col("wins")
    z = col("log_odds")
    probability = 1 / (1 + exp(-z))
    matrix_entries = (
        design_matrix.withColumn("log_odds", log_odds)
        .select(
            "terms",
            ((trades * log1p(exp(z)) - wins * z) / size("terms")).alias("loss"),
            (trades * probability - wins).alias("slope"),
            (trades * probability * (1 - probability)).alias("curvature"),
        )
        .withColumn("row", explode("terms"))
        .withColumn("column", explode("terms"))
        .groupBy("row", "column")
        .sum("loss", "slope", "curvature")
    )
    sums = np.zeros((3, len(weights), len(weights)))
    for row, column, *values in matrix_entries.collect():
        sums[:, row, column] = values
    return np.trace(sums[0]), np.diag(sums[1]), sums[2]
