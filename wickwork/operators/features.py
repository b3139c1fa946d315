"""Compute indicators for every candle in a single shuffle.

Most indicators depend on their own previous value, which no Spark window can express. Candles are
therefore shuffled and sorted by series and block, and streamed through Arrow. Lags and rolling
aggregates of the indicators are computed in the same pass to avoid a second shuffle.

A block in the middle of a long series needs the exit state of the previous block. Each such block
is first evaluated from a zero state, producing one row per block. These rows are propagated along
the series to recover the true states. Double-smoothed values (ADX, the MACD signal) need a second
such pass. History is never truncated: every value is computed from its series' first candle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    size,
    timestamp_micros,
    unix_micros,
    when,
)

from wickwork.functions import indicators, vectors
from wickwork.functions.columns import is_true
from wickwork.functions.indicators import FORMULAS, STATE_SIZE, CandleBatch
from wickwork.keys import CANDLE_KEY, SERIES_KEY
from wickwork.operators.blocks import (
    BLOCK,
    NEXT_OFFSET,
    OFFSET,
    IS_OWNED,
    POSITION,
    Blocks,
    build_block_layout,
    estimate_task_count,
)
from wickwork.operators.rows import can_broadcast, join_lookup
from wickwork.session import ship_package
from wickwork.sources.folders import materialize

STATE = "state"
SAVEPOINT_INTERVAL = 64

_ORDER = ("open_time",)
_SKIPPED = "_skipped"
_FRAME_COMBINERS = {"mean": np.add, "min": np.minimum, "max": np.maximum}


@dataclass(frozen=True)
class LookbackFeature:
    """A lag or rolling aggregate of an indicator over the previous ``candles`` candles.

    ``statistic`` is either ``lag``, for the value that many candles ago, or ``mean``, ``min`` or
    ``max``, which are null unless every candle in the window has a value.
    """

    indicator: str
    candles: int
    statistic: str = "lag"

    @property
    def name(self) -> str:
        return f"{self.indicator}_{self.statistic}{self.candles}"

    def __str__(self) -> str:
        return self.name


Feature = str | LookbackFeature


@dataclass(frozen=True)
class Derivation:
    """A transformation from each candle's features and ``keep`` columns to output rows.

    If the features can be reduced to a few columns, ``summary`` defines them and ``finish`` reads
    only those. Otherwise ``finish`` reads the features, and takes as extra arguments the names of
    passthrough columns to populate on one row per candle. ``held_as`` maps features to the columns
    of that row that already contain them.
    """

    features: Sequence[Feature]
    keep: Sequence[str]
    finish: Callable[..., DataFrame]
    summary: Mapping[str, Column] | None = None
    held_as: Mapping[str, str] = field(default_factory=dict)

    def build(self, features: DataFrame) -> DataFrame:
        return self.finish(features.withColumns(dict(self.summary or {})))

    def over(self, candles: DataFrame) -> DataFrame:
        return self.build(compute_features(candles, self.features, self.keep))


def compute_features(
    candles: DataFrame, features: Iterable[Feature], keep: Sequence[str] = ()
) -> DataFrame:
    """Return each candle's key, position and ``keep`` columns, plus one column per feature."""
    return compute_feature_blocks(candles, features, keep).result()


def compute_feature_blocks(
    candles: DataFrame, features: Iterable[Feature], keep: Sequence[str] = ()
) -> Blocks:
    """Return the rows of ``compute_features`` as ``Blocks``, ready for running aggregates."""
    initial_columns = {_SKIPPED: lit(0), STATE: lit(None).cast("array<double>")}
    return _FeaturePass.of(features, keep).run(candles.withColumns(initial_columns))


def resume_features(
    candles: DataFrame,
    savepoints: DataFrame,
    features: Iterable[Feature],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like ``compute_features``, but resume each series from its savepoint candle, if any.

    A savepoint is an earlier result row with a non-null ``state`` (every 64th candle). Pass at most
    one per series. Features are complete ``lookback(features)`` candles after the savepoint.
    """
    resume_points = savepoints.select(
        *SERIES_KEY,
        col("open_time").alias("_start"),
        (col(POSITION) - 1).alias(_SKIPPED),
        STATE,
    )
    is_start = is_true(col("open_time") == col("_start"))

    def skip_to_savepoint(lookup: DataFrame) -> DataFrame:
        return (
            join_lookup(candles, lookup, SERIES_KEY, "open_time", "left")
            .where(col("_start").isNull() | (col("open_time") >= col("_start")))
            .fillna({_SKIPPED: 0})
        )

    if can_broadcast(resume_points) or resume_points.isEmpty():
        remaining = skip_to_savepoint(resume_points).withColumn(
            STATE, when(is_start, col(STATE))
        )
    else:
        # States make up most of the lookup's size, so join them to only one candle per series.
        rows = skip_to_savepoint(materialize(resume_points.drop(STATE)))
        start_rows = rows.where(is_start).join(
            resume_points.select(*SERIES_KEY, STATE), SERIES_KEY
        )
        remaining = start_rows.unionByName(
            rows.where(~is_start), allowMissingColumns=True
        )
    return (
        replace(_FeaturePass.of(features, keep), saves_state=True)
        .run(remaining)
        .result()
    )


def lookback(features: Iterable[Feature]) -> int:
    """Return how many preceding candles the features need, in addition to the recurrence state."""
    lookbacks = (
        _get_formula(feature).lookback
        + (feature.candles if isinstance(feature, LookbackFeature) else 0)
        for feature in features
    )
    return max([1, *lookbacks])


@dataclass(frozen=True)
class _FeaturePass:
    """A single evaluation of the feature formulas over the candles."""

    features: tuple[Feature, ...]
    keep: tuple[str, ...]
    saves_state: bool = False

    @classmethod
    def of(cls, features: Iterable[Feature], keep: Sequence[str]) -> _FeaturePass:
        return cls(tuple(dict.fromkeys(features)), (*CANDLE_KEY, *keep))

    @property
    def evaluated(self) -> tuple[Feature, ...]:
        """The features to evaluate. Saving state adds all recurrences so any feature can resume."""
        stateful = [name for name, formula in FORMULAS.items() if formula.level]
        return (*self.features, *stateful) if self.saves_state else self.features

    def run(self, candles: DataFrame) -> Blocks:
        ship_package(candles.sparkSession)
        formulas = [_get_formula(feature) for feature in self.evaluated]
        input_columns = [column for formula in formulas for column in formula.reads]
        candles = candles.select(
            *dict.fromkeys([*self.keep, *input_columns]), STATE, _SKIPPED
        )

        unsplit_df, unsplit_count, split_df, split_count = build_block_layout(
            candles, SERIES_KEY, _ORDER, lookback(self.features)
        )
        rows = _repartition_blocks(unsplit_df, unsplit_count)
        if split_df is not None:
            # Every pass reads all columns and rows of this shuffle, so Spark reuses the exchange.
            split_df = with_states = _repartition_blocks(split_df, split_count)
            for level in range(
                1, max((formula.level for formula in formulas), default=0) + 1
            ):
                with_states = _with_entry_states(
                    split_df, self._entry_states(with_states, level)
                )
            rows = with_states.unionByName(rows)

        fields = [
            *rows.select(*self.keep, BLOCK).dtypes,
            (POSITION, "bigint"),
            *((str(feature), "double") for feature in self.features),
            *([(STATE, "array<double>")] if self.saves_state else []),
        ]
        features_df = _sort_within_partitions(rows).mapInArrow(
            self._emit_rows, _to_ddl(fields)
        )
        return Blocks(
            features_df.withColumn(IS_OWNED, lit(True)),
            tuple(SERIES_KEY),
            _ORDER,
            split_df is not None,
        )

    def _entry_states(self, rows: DataFrame, level: int) -> DataFrame:
        """Return the first candle and entry state, up to ``level``, of each non-initial block."""

        def propagate_exit_states(exits: pa.Table) -> pa.Table:
            exits = exits.sort_by(BLOCK)
            start = exits[OFFSET].to_numpy() + 1
            end = exits[NEXT_OFFSET].to_numpy() + 1
            exit_states = np.stack(exits[STATE].to_numpy(), axis=1)
            states = indicators.propagate_states(
                exit_states, start, end, start > start[0], level
            )
            columns = dict(zip(exits.column_names, exits.columns))
            return pa.table(
                columns | {BLOCK: exits[BLOCK].to_numpy() + 1, STATE: list(states.T)}
            )

        # Pass timestamps as epoch microseconds: a grouped Arrow function can only return UTC ones.
        sorted_df = _sort_within_partitions(rows).withColumn(
            "open_time", unix_micros("open_time")
        )
        schema = _to_ddl(
            sorted_df.select(*CANDLE_KEY, BLOCK, OFFSET, NEXT_OFFSET, STATE).dtypes
        )
        exits = sorted_df.mapInArrow(self._emit_exits, schema)
        entry_states = exits.groupBy(*SERIES_KEY).applyInArrow(
            propagate_exit_states, schema
        )
        return entry_states.withColumn("open_time", timestamp_micros("open_time"))

    def _emit_exits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for candles, _, is_new in self._evaluate(batches):
            is_boundary = (
                candles.position
                == candles.batch[NEXT_OFFSET].fill_null(-1).to_numpy() + 1
            )
            exits = candles.batch.select([*CANDLE_KEY, BLOCK, OFFSET, NEXT_OFFSET])
            exits = exits.append_column(
                STATE, _build_state_column(candles.states, is_boundary)
            )
            yield exits.filter(is_boundary & is_new)

    def _emit_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candles, values, is_new in self._evaluate(batches):
            columns = {name: candles.batch[name] for name in (*self.keep, BLOCK)}
            columns[POSITION] = pa.array(candles.position)
            for feature in self.features:
                columns[str(feature)] = pa.array(values[feature], from_pandas=True)
            if self.saves_state:
                is_savepoint = candles.position % SAVEPOINT_INTERVAL == 0
                columns[STATE] = _build_state_column(candles.states, is_savepoint)
            is_owned = candles.batch[IS_OWNED].to_numpy(zero_copy_only=False)
            yield pa.record_batch(columns).filter(is_owned & is_new)

    def _evaluate(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[CandleBatch, dict[Feature, np.ndarray], np.ndarray]]:
        """Evaluate batch by batch, so that memory usage does not grow with block size.

        The previous batch's tail is prepended to each batch; the yielded mask marks the new rows.
        """
        tail = None
        for new_batch in batches:
            batch = new_batch if tail is None else pa.concat_batches([tail, new_batch])
            candles = _batch_to_candles(batch)
            values = {
                feature: _evaluate(candles, feature) for feature in self.evaluated
            }
            yield candles, values, np.arange(
                batch.num_rows
            ) >= batch.num_rows - new_batch.num_rows
            tail = _slice_tail(candles, lookback(self.features))


def _get_formula(feature: Feature) -> indicators.Formula:
    return FORMULAS[feature if isinstance(feature, str) else feature.indicator]


def _evaluate(candles: CandleBatch, feature: Feature) -> np.ndarray:
    if isinstance(feature, str):
        return candles[feature]
    values = candles[feature.indicator]
    if feature.statistic == "lag":
        return vectors.lag(values, feature.candles, candles.depth)
    previous = vectors.lag(values, 1, candles.depth)
    combine = _FRAME_COMBINERS[feature.statistic]
    aggregated = vectors.rolling_reduce(
        combine, previous, feature.candles, candles.depth
    )
    return aggregated / feature.candles if feature.statistic == "mean" else aggregated


def _repartition_blocks(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition by series and block, and shift offsets by the candles before the savepoint."""
    num_tasks = estimate_task_count(rows.sparkSession, row_count)
    partitioned = rows.repartitionById(
        num_tasks, (pmod(F.hash(*SERIES_KEY), num_tasks) + col(BLOCK)) % num_tasks
    )
    offsets = {name: col(name) + col(_SKIPPED) for name in (OFFSET, NEXT_OFFSET)}
    # Use empty arrays: Spark takes quadratic time to write consecutive null arrays to Arrow.
    return partitioned.withColumns({**offsets, STATE: coalesce(STATE, array())}).drop(
        _SKIPPED
    )


def _with_entry_states(rows: DataFrame, entry_states: DataFrame) -> DataFrame:
    """Set each block's entry state on its first row, unless that row has a savepoint state."""
    state_lookup = entry_states.select(*CANDLE_KEY, BLOCK, col(STATE).alias("_entry"))
    joined = rows.join(broadcast(state_lookup), [*CANDLE_KEY, BLOCK], "left")
    entry_state = when(size(STATE) == 0, col("_entry"))
    return joined.withColumn(STATE, coalesce(entry_state, STATE)).drop("_entry")


def _sort_within_partitions(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions(*SERIES_KEY, BLOCK, *_ORDER)


def _batch_to_candles(batch: pa.RecordBatch) -> CandleBatch:
    """Build a ``CandleBatch``, reading each block's offset and entry state from its first row."""
    is_start = np.arange(batch.num_rows) == 0
    for name in (*SERIES_KEY, BLOCK):
        ids = batch[name].to_numpy()
        is_start[1:] |= ids[1:] != ids[:-1]
    starts = np.flatnonzero(is_start)
    block_start = starts[np.cumsum(is_start) - 1]
    depth = np.arange(batch.num_rows) - block_start

    input_states = batch[STATE].take(starts)
    entry_states = np.zeros((len(starts), STATE_SIZE))
    has_state = input_states.value_lengths().to_numpy() > 0
    entry_states[has_state] = input_states.flatten().to_numpy().reshape(-1, STATE_SIZE)
    return CandleBatch(
        batch, batch[OFFSET].to_numpy()[block_start] + depth + 1, depth, entry_states.T
    )


def _slice_tail(candles: CandleBatch, num_rows: int) -> pa.RecordBatch:
    """Return up to ``num_rows`` trailing rows of the last block, rebased to start a new block."""
    num_rows = min(num_rows, candles.depth[-1] + 1)
    tail = candles.batch.slice(candles.batch.num_rows - num_rows)
    columns = dict(zip(tail.column_names, tail.columns))
    columns[OFFSET] = np.full(num_rows, candles.position[-num_rows] - 1)
    columns[STATE] = _build_state_column(
        candles.states[:, -num_rows:], np.arange(num_rows) == 0
    )
    return pa.record_batch(columns, schema=tail.schema)


def _build_state_column(states: np.ndarray, is_selected: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(is_selected) * STATE_SIZE]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, states[:, is_selected].T.ravel(), mask=pa.array(~is_selected)
    )


def _to_ddl(fields: Iterable[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields)
