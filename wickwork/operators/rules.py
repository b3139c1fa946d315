"""Compile trading rules ("metrics") from configuration rows into column expressions."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from decimal import Decimal
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, posexplode, when

from wickwork.functions.columns import Operand, above, all_of, at_least, at_most, below
from wickwork.keys import CANDLE_KEY, SERIES_KEY
from wickwork.operators import indicators
from wickwork.operators.features import Derivation, Feature, LookbackFeature
from wickwork.strategy import BUY, SELL

# Rules are inlined into query plans, so the rule set must stay small, like a configuration file.
MAX_RULES = 10_000

# Outcomes are packed into bitmasks. Larger masks would generate code that is too long to compile.
_RULES_PER_MASK = 12

Comparison = Callable[[Operand, Operand], Column]


@dataclass(frozen=True)
class Rule:
    """One row of the rule table. A null ``symbol_id`` or ``interval_id`` matches any value."""

    metric_code: str
    side: str | None
    category: str | None
    metric_weight: Decimal
    indicator_name: str
    direction: str
    compare_name: str | None = None
    threshold_start: Decimal | None = None
    threshold_end: Decimal | None = None
    inclusive: bool | None = None
    window_size: int = 1
    symbol_id: int | None = None
    interval_id: int | None = None
    metric_id: int | None = None

    @property
    def scope(self) -> dict[str, int]:
        return {
            name: value
            for name in SERIES_KEY
            if (value := getattr(self, name)) is not None
        }

    @property
    def indicator(self) -> str:
        return self.indicator_name.lower()

    @property
    def test(self) -> str:
        """String signature of the rule, covering its scope and condition."""
        return repr(
            replace(self, metric_code="", category=None, metric_weight=Decimal(0))
        )


class Condition(NamedTuple):
    """A rule's predicate and the features required to evaluate it."""

    fires: Column
    features: Sequence[Feature] = ()


def _make_standard_rule(
    code: str, side: str, category: str, weight: str, *condition_args: str, **options
) -> Rule:
    if "level" in options:
        options["threshold_start"] = Decimal(options.pop("level"))
    return Rule(code, side, category, Decimal(weight), *condition_args, **options)


# Standard rules for two-hour candles: code, side, category, weight, then the condition.
STANDARD_RULES = (
    _make_standard_rule(
        "ADX_STRONG", BUY, "trend", "1.00", "ADX14", "ABOVE", level="20", inclusive=True
    ),
    _make_standard_rule(
        "MACD_BULL", BUY, "momentum", "1.30", "MACD", "CROSS_UP", "MACD_SIGNAL"
    ),
    _make_standard_rule(
        "RSI_BULL", BUY, "momentum", "1.00", "RSI14", "ABOVE", level="50"
    ),
    _make_standard_rule(
        "VOL_OK",
        BUY,
        "volatility",
        "0.80",
        "BB_WIDTH",
        "ABOVE",
        level="0.03",
        inclusive=True,
    ),
    _make_standard_rule(
        "TREND_DOWN", SELL, "trend", "1.20", "EMA200", "TREND_DOWN", window_size=3
    ),
    _make_standard_rule(
        "ADX_WEAK", SELL, "trend", "1.00", "ADX14", "BELOW", level="20"
    ),
    _make_standard_rule(
        "MACD_BEAR", SELL, "momentum", "1.30", "MACD", "CROSS_DOWN", "MACD_SIGNAL"
    ),
    _make_standard_rule(
        "MACD_HIST_DOWN", SELL, "momentum", "1.20", "MACD_HIST", "TREND_DOWN"
    ),
    _make_standard_rule(
        "RSI_BEAR", SELL, "momentum", "1.00", "RSI14", "BELOW", level="45"
    ),
    _make_standard_rule("FAIL_BB_UP", SELL, "volatility", "0.90", "BB_UP14", "REJECT"),
)


def load_rules(rule_table: DataFrame) -> list[Rule]:
    """Collect the rule table into ``Rule`` objects, sorted by ``metric_code``."""
    rows = rule_table.select([field.name for field in fields(Rule)]).take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(f"the rule table has more than {MAX_RULES} rows")
    return sorted((Rule(*row) for row in rows), key=lambda rule: rule.metric_code)


def load_active_rules(rule_table: DataFrame) -> list[Rule]:
    """Load the active rules, treating a null ``is_active`` as true."""
    return load_rules(rule_table.filter(coalesce("is_active", lit(True))))


def build_condition(rule: Rule) -> Condition:
    """Build a rule's condition. Rules that are incomplete or use unknown names never fire."""
    is_valid = (
        rule.direction in _CONDITION_BUILDERS
        and rule.indicator_name in indicators.NAMES
        and rule.window_size >= 1
    )
    condition = _CONDITION_BUILDERS[rule.direction](rule) if is_valid else None
    if condition is None:
        return Condition(lit(False))
    return Condition(condition.fires, [rule.indicator, *condition.features])


def flag_name(index: int) -> str:
    return f"rule_{index}"


def rule_flags(
    rules: Sequence[Rule], evaluated_rules: Sequence[Rule] = ()
) -> Derivation:
    """Derive a ``flag_name(index)`` column per rule: 1 if it fires, 0 if not, null if out of scope.

    If ``evaluated_rules`` covers every rule's signature, their bitmask summary is reused.
    """
    can_reuse_masks = {rule.test for rule in rules} <= {
        rule.test for rule in evaluated_rules
    }
    packed_rules = evaluated_rules if can_reuse_masks else rules
    conditions = [build_condition(rule) for rule in packed_rules]
    masks, outcomes = {}, {}
    for start in range(0, len(packed_rules), _RULES_PER_MASK):
        group = packed_rules[start : start + _RULES_PER_MASK]
        # Hash the rule signatures into the name so that derivations only share equivalent masks.
        signatures = repr([rule.test for rule in group]).encode()
        mask_name = f"fired_{hashlib.sha256(signatures).hexdigest()[:16]}"
        bits = []
        for bit, rule in enumerate(group):
            bits.append(when(conditions[start + bit].fires, 1 << bit).otherwise(0))
            outcomes[rule.test] = expr(f"({mask_name} >> {bit}) & 1")
        masks[mask_name] = reduce(lambda left, right: left.bitwiseOR(right), bits)
    flags = {
        flag_name(index): when_in_scope(rule, outcomes[rule.test])
        for index, rule in enumerate(rules)
    }
    features = [feature for condition in conditions for feature in condition.features]
    return Derivation(features, ["close_time"], lambda df: df.withColumns(flags), masks)


def rule_value_rows(rules: Sequence[Rule]) -> Derivation:
    """Derive one row per candle and in-scope rule, timestamped with the candle's close time."""
    flags = rule_flags(rules)
    metric_ids = expr(f"array({', '.join(f'{rule.metric_id}L' for rule in rules)})")
    flag_array = expr(f"array({', '.join(map(flag_name, range(len(rules))))})")
    metric_value = when(col("flag") == 1, Decimal("1.0000")).otherwise(
        Decimal("0.0000")
    )

    def unpivot_flags(summaries: DataFrame) -> DataFrame:
        return (
            flags.finish(summaries)
            .select(
                *CANDLE_KEY, "close_time", posexplode(flag_array).alias("place", "flag")
            )
            .filter(isnotnull("flag"))
            .select(
                *CANDLE_KEY,
                col("close_time").alias("calculating_at"),
                metric_ids[col("place")].alias("metric_id"),
                metric_value.alias("metric_value"),
            )
        )

    return replace(flags, finish=unpivot_flags)


def when_in_scope(rule: Rule, value: Column) -> Column:
    """Return ``value`` for candles in the rule's scope, otherwise null."""
    if not rule.scope:
        return value
    return when(
        all_of(col(name) == scope_id for name, scope_id in rule.scope.items()), value
    )


def _threshold_condition(
    beyond: Comparison, reaches: Comparison, rule: Rule
) -> Condition | None:
    value = rule.indicator
    compare = reaches if rule.inclusive else beyond
    if rule.compare_name is not None:
        other = _compared_indicator(rule)
        return other and Condition(compare(value, other), [other])
    if rule.threshold_start is None:
        return None
    start = float(rule.threshold_start)
    if rule.threshold_end is None:
        return Condition(compare(value, start))
    return Condition(at_least(value, start) & at_most(value, float(rule.threshold_end)))


def _crossover_condition(beyond: Comparison, rule: Rule) -> Condition | None:
    value = rule.indicator
    previous = LookbackFeature(rule.indicator, 1)
    if other := _compared_indicator(rule):
        other_previous = LookbackFeature(other, 1)
        crossed = beyond(value, other) & ~beyond(previous.name, other_previous.name)
        return Condition(crossed, [previous, other, other_previous])
    if rule.compare_name is not None or rule.threshold_start is None:
        return None
    threshold = float(rule.threshold_start)
    return Condition(
        beyond(value, threshold) & ~beyond(previous.name, threshold), [previous]
    )


def _lookback_condition(beyond: Comparison, statistic: str, rule: Rule) -> Condition:
    baseline = LookbackFeature(rule.indicator, rule.window_size, statistic)
    return Condition(beyond(rule.indicator, baseline.name), [baseline])


def _rejection_condition(rule: Rule) -> Condition:
    """Match candles that touch the indicator but close below it for SELL, or above it otherwise."""
    indicator = rule.indicator
    if rule.side == SELL:
        return Condition(
            at_least("high", indicator) & above(indicator, "price"), ["high", "price"]
        )
    return Condition(
        at_most("low", indicator) & below(indicator, "price"), ["low", "price"]
    )


def _compared_indicator(rule: Rule) -> str | None:
    return rule.compare_name.lower() if rule.compare_name in indicators.NAMES else None


_CONDITION_BUILDERS: dict[str, Callable[[Rule], Condition | None]] = {
    "ABOVE": partial(_threshold_condition, above, at_least),
    "BELOW": partial(_threshold_condition, below, at_most),
    "CROSS_UP": partial(_crossover_condition, above),
    "CROSS_DOWN": partial(_crossover_condition, below),
    "TREND_UP": partial(_lookback_condition, above, "lag"),
    "TREND_DOWN": partial(_lookback_condition, below, "lag"),
    "EXPAND": partial(_lookback_condition, above, "mean"),
    "REJECT": _rejection_condition,
}
