"""Build data-skipping filters from the symbol and time ranges that a DataFrame covers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    lit,
    unix_date,
    unix_micros,
)

from wickwork.functions.times import in_range, timestamp_literal, utc_month

# A filter on immutable columns only, so it keeps or drops all versions of a row together.
Scope = Callable[[DataFrame], DataFrame]

# Partition column of month-partitioned tables. Null for rows stored outside a month partition.
MONTH = "month"

# Above this many spans the filter costs more than it saves, so filtering is skipped.
_MAX_SPANS = 500
# A predicate with many spans generates a single method that is too large for the JVM to compile.
_SMALL_SPAN_COUNT = 8


def period(time_col: str, start: str | None, end: str | None) -> Scope:
    """Return a filter for rows from ``start`` up to ``end`` that also prunes month partitions."""
    month = col(MONTH)
    start_month, end_month = (
        month if bound is None else utc_month(timestamp_literal(bound))
        for bound in (start, end)
    )

    def apply_filter(rows: DataFrame) -> DataFrame:
        return rows.filter(
            in_range(time_col, start, end)
            & (month.isNull() | month.between(start_month, end_month))
        )

    return apply_filter


class Spans:
    """Min/max symbol ID and timestamp ranges of a DataFrame, per interval and month.

    A late-arriving row adds its own narrow span instead of widening one range across the table.
    """

    def __init__(
        self, rows: DataFrame, start: Column | str, end: Column | str | None = None
    ) -> None:
        end = start if end is None else end
        bounds = {
            "symbol": ("symbol_id", "symbol_id"),
            "time": (unix_micros(start), unix_micros(end)),
            "month": (unix_date(utc_month(start)), unix_date(utc_month(end))),
        }
        range_aggs = (
            array(F.min(lower), F.max(upper)).alias(name)
            for name, (lower, upper) in bounds.items()
        )
        interval = col("interval_id") if "interval_id" in rows.columns else lit(None)
        grouped = rows.filter(isnotnull(start)).groupBy(
            interval.alias("interval"), utc_month(start)
        )
        self._spans = grouped.agg(count("*").alias("rows"), *range_aggs).take(
            _MAX_SPANS + 1
        )
        self._are_many = len(self._spans) > _MAX_SPANS
        self.count = (
            rows.count() if self._are_many else sum(span.rows for span in self._spans)
        )

    def of(self, time_col: str) -> Scope:
        """Return a filter for rows whose ``time_col`` falls within one of the spans."""
        return self._scope(time_col, self._spans)

    def near(self, time_col: str) -> Scope:
        """Return a filter matching a superset of ``of``, for callers that then match rows by key.

        It scans the same month partitions, but evaluates only a few merged spans per row.
        """
        spans = self._spans
        if len(spans) > _SMALL_SPAN_COUNT:
            intervals = dict.fromkeys(span.interval for span in spans)
            spans = [
                _merge_spans(
                    [span for span in spans if span.interval == interval], interval
                )
                for interval in intervals
            ]
        return self._scope(
            time_col,
            spans if len(spans) <= _SMALL_SPAN_COUNT else [_merge_spans(spans, None)],
        )

    def _scope(self, time_col: str, filter_spans: Sequence[Row]) -> Scope:
        partition_predicates = [f"{MONTH} IS NULL"]
        row_predicates = ["false"]
        for span in self._spans:
            month_predicate = _range_predicate(MONTH, "date_from_unix_date", span.month)
            partition_predicates.append(
                _interval_predicate_prefix(span) + month_predicate
            )
        for span in filter_spans:
            prefix = _interval_predicate_prefix(span)
            symbol_predicate = _range_predicate("symbol_id", "bigint", span.symbol)
            row_predicates.append(
                f"{prefix}{symbol_predicate} AND {_range_predicate(time_col, 'timestamp_micros', span.time)}"
            )

        def apply_filter(rows: DataFrame) -> DataFrame:
            if self._are_many:
                return rows
            rows = rows.filter(" OR ".join(row_predicates))
            return (
                rows.filter(" OR ".join(partition_predicates))
                if MONTH in rows.columns
                else rows
            )

        return apply_filter


def _merge_spans(spans: Sequence[Row], interval: int | None) -> Row:
    def merge_bounds(name: str) -> list[int]:
        return [
            min(span[name][0] for span in spans),
            max(span[name][1] for span in spans),
        ]

    return Row(
        interval=interval, symbol=merge_bounds("symbol"), time=merge_bounds("time")
    )


def _interval_predicate_prefix(span: Row) -> str:
    return "" if span.interval is None else f"interval_id = {span.interval} AND "


def _range_predicate(column: str, sql_function: str, bounds: list[int]) -> str:
    return f"{column} >= {sql_function}({bounds[0]}) AND {column} <= {sql_function}({bounds[1]})"
