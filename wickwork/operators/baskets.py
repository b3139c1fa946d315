"""Build and aggregate baskets: the sorted codes of the rules that fired on a bar.

Baskets are shuffled as a ``bits`` bitmask (one bit per rule, in 64-bit words) and decoded last.
All functions expect the rules sorted by code, as returned by ``load_rules``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, getbit, lit, when

from wickwork.keys import SERIES_KEY, SIGNAL_TIME_KEY
from wickwork.operators.rules import Rule, flag_name

_WORD_BITS = 64


class LoggedBaskets:
    """Baskets derived from a table of logged rule values."""

    def __init__(self, rule_values_df: DataFrame, rules: Sequence[Rule]) -> None:
        self._rule_values = rule_values_df
        self._rules = rules

    def of(self, signals_df: DataFrame) -> DataFrame:
        """Add the ``basket`` for each signal's bar, or an empty basket if nothing was logged."""
        return _decode_baskets(self._with_bits(signals_df), self._rules)

    def tally(
        self, trades_df: DataFrame, group_cols: Sequence[Column | str] = ()
    ) -> DataFrame:
        return tally(self._with_bits(trades_df), self._rules, group_cols)

    def tally_bars(self) -> DataFrame:
        """Count the ``bars`` for each distinct ``basket``."""
        bar_counts_df = (
            self._bars(self._rule_values).groupBy("bits").agg(count("*").alias("bars"))
        )
        return _decode_baskets(bar_counts_df, self._rules)

    def _with_bits(self, signals_df: DataFrame) -> DataFrame:
        fired_rules_df = self._rule_values.filter(col("metric_value") > 0)
        return signals_df.join(self._bars(fired_rules_df), SIGNAL_TIME_KEY, "left")

    def _bars(self, rule_values_df: DataFrame) -> DataFrame:
        metric_ids_sql = ", ".join(f"{rule.metric_id}L" for rule in self._rules)
        bit_index = expr(
            f"CAST(array_position(array({metric_ids_sql}), metric_id) AS INT) - 1"
        )
        word_exprs = (
            expr(
                f"bit_or(IF(place BETWEEN {offset} AND {offset + _WORD_BITS - 1}, 1L << place, 0L))"
            )
            for offset in _word_offsets(self._rules)
        )
        return (
            rule_values_df.withColumn("place", when(col("metric_value") > 0, bit_index))
            .groupBy(*SERIES_KEY, col("calculating_at").alias("signal_time"))
            .agg(array(*word_exprs).alias("bits"))
        )


def pack_rule_flags(rules: Sequence[Rule]) -> Column:
    """Pack the ``rule_flags`` columns into the ``bits`` bitmask."""

    def build_word_sql(offset: int) -> str:
        bit_indices = range(offset, min(offset + _WORD_BITS, len(rules)))
        return " | ".join(
            ["0L", *(f"IF({flag_name(i)} = 1, 1L << {i}, 0L)" for i in bit_indices)]
        )

    return expr(f"array({', '.join(map(build_word_sql, _word_offsets(rules)))})").alias(
        "bits"
    )


def tally(
    trades_df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate ``trades``, ``wins`` and ``profit`` by ``basket`` and ``group_cols``."""
    stats_df = trades_df.groupBy(*group_cols, "bits").agg(
        count("*").alias("trades"),
        count_if("won").alias("wins"),
        F.sum("pnl_pct").alias("profit"),
    )
    return _decode_baskets(stats_df, rules)


def _word_offsets(rules: Sequence[Rule]) -> range:
    return range(0, len(rules) + 1, _WORD_BITS)


def _decode_baskets(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def is_bit_set(code: Column, bit_index: Column) -> Column:
        return (
            getbit(
                col("bits")[(bit_index / _WORD_BITS).cast("int")],
                bit_index % _WORD_BITS,
            )
            == 1
        )

    codes = lit([rule.metric_code for rule in rules]).cast("array<string>")
    return df.withColumn("basket", F.filter(codes, is_bit_set)).drop("bits")
