"""Technical indicator formulas, evaluated on one Arrow batch of sorted candles.

They follow Wilder (1978) for RSI, ATR, DI and ADX, Appel (2005) for MACD, Bollinger (2001) for the
bands, Granville (1963) for OBV, and Chande and Kroll (1994) for the stochastic RSI.

Prices are represented in ticks (the last decimal place of a stored price), mostly as exact deltas
between consecutive candles. This preserves precision for small moves in a high price and yields
exact zeros in a flat market.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickwork.functions import vectors

PERIOD = 14
BAND_DEVIATIONS = 2
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
EMA_PERIODS = (9, 20, 21, 50, 200)
REGRESSION_PERIOD = 50
FLAT_RSI_RANGE = 1e-9

TICKS_PER_PRICE = 1e10
TICKS_PER_VOLUME = 1e18


class ExponentialSmoother(NamedTuple):
    """Exponential smoothing, seeded with the simple mean of the first ``period`` inputs.

    Later values are ``previous + rate * (input - previous)``. ``delay`` is the number of candles
    before the first input. ``level`` is 2 if the input is itself smoothed, otherwise 1.
    """

    period: int
    rate: float
    delay: int = 0
    level: int = 1

    def rates(self, position: np.ndarray) -> np.ndarray:
        """Return each candle's smoothing factor; 1/n during warm-up yields a simple mean."""
        input_count = np.maximum(position - self.delay, 1)
        return np.where(input_count <= self.period, 1 / input_count, self.rate)

    def retained(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the cumulative decay factor from position ``start`` to position ``end``."""
        start = np.maximum(start - self.delay, 1)
        end = np.maximum(end - self.delay, 1)
        warmup_decay = np.minimum(start, self.period) / np.minimum(end, self.period)
        steps = np.maximum(end, self.period) - np.maximum(start, self.period)
        return warmup_decay * (1 - self.rate) ** steps


SMOOTHERS = {
    **{
        f"ema{n}": ExponentialSmoother(n, 2 / (n + 1))
        for n in (*EMA_PERIODS, MACD_FAST, MACD_SLOW)
    },
    **dict.fromkeys(
        ("gain", "loss", "true_range", "plus_move", "minus_move"),
        ExponentialSmoother(PERIOD, 1 / PERIOD, delay=1),
    ),
    "macd": ExponentialSmoother(
        MACD_SIGNAL, 2 / (MACD_SIGNAL + 1), delay=MACD_SLOW - 1, level=2
    ),
    "dx": ExponentialSmoother(PERIOD, 1 / PERIOD, delay=PERIOD, level=2),
}

# Layout of the state vector at one candle: one slot per smoother, then the digits of OBV.
STATE_SLOTS = {name: slot for slot, name in enumerate(SMOOTHERS)}
OBV_SLOTS = slice(len(SMOOTHERS), len(SMOOTHERS) + vectors.DECIMAL_DIGITS)
STATE_SIZE = OBV_SLOTS.stop


class CandleBatch:
    """Concatenated segments of consecutive candles. ``candles[name]`` evaluates a formula.

    A segment starts wherever ``segment_offset`` is 0. Unless that is the first candle of its
    series, ``initial_states`` (one column per segment) must hold the state at that candle.
    """

    def __init__(
        self,
        batch: pa.RecordBatch,
        position: np.ndarray,
        segment_offset: np.ndarray,
        initial_states: np.ndarray,
    ) -> None:
        self.batch = batch
        self.position = position
        self.depth = segment_offset
        self.states = np.zeros((STATE_SIZE, batch.num_rows))
        self._starts = np.flatnonzero(segment_offset == 0)
        self._entry_states = initial_states
        self._values: dict[str, np.ndarray] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._values:
            self._values[name] = FORMULAS[name].evaluate(self)
        return self._values[name]

    def digits(self, column: str) -> np.ndarray:
        if column not in self._values:
            self._values[column] = vectors.to_digits(self.batch[column])
        return self._values[column]

    def change(self, digits: np.ndarray) -> np.ndarray:
        """Return the exact difference from the previous candle."""
        return vectors.digits_to_float(digits - vectors.lag(digits, 1, self.depth))

    def smooth(self, name: str, inputs: np.ndarray) -> np.ndarray:
        rates = SMOOTHERS[name].rates(self.position)
        return self._smoothed(name, 1 - rates, rates * inputs)

    def ema_gap(self, period: int) -> np.ndarray:
        """Return the EMA minus the close."""
        name = f"ema{period}"
        decay = 1 - SMOOTHERS[name].rates(self.position)
        return self._smoothed(name, decay, -decay * self.step)

    def earlier_closes(
        self, window_size: int, drift: np.ndarray | float = 0.0
    ) -> Iterator[np.ndarray]:
        """Yield the window's closes, latest first, detrended by a line through the latest."""
        deltas = np.concatenate([np.full(window_size, np.nan), self.step])
        diff = np.zeros(len(self.step))
        for lag in range(window_size):
            yield diff
            diff = diff - (deltas[window_size - lag : len(deltas) - lag] - drift)

    @cached_property
    def close(self) -> np.ndarray:
        return vectors.digits_to_float(self.digits("close_price"))

    @cached_property
    def step(self) -> np.ndarray:
        return self.change(self.digits("close_price"))

    @cached_property
    def band(self) -> tuple[np.ndarray, np.ndarray]:
        """Rolling mean and population standard deviation of the close."""
        diffs = list(self.earlier_closes(PERIOD))
        mean_diff = sum(diffs) / PERIOD
        stddev = np.sqrt(sum((diff - mean_diff) ** 2 for diff in diffs) / PERIOD)
        return (self.close + mean_diff) / TICKS_PER_PRICE, stddev / TICKS_PER_PRICE

    @cached_property
    def moves(self) -> dict[str, np.ndarray]:
        """True range and directional movement (+DM and -DM)."""
        high = self.digits("high_price")
        low = self.digits("low_price")
        previous_close = vectors.lag(self.digits("close_price"), 1, self.depth)
        range_above = np.maximum(vectors.digits_to_float(high - previous_close), 0)
        range_below = np.maximum(vectors.digits_to_float(previous_close - low), 0)
        up_move = self.change(high)
        down_move = -self.change(low)
        net_move = self.change(high + low)
        return {
            "true_range": range_above + range_below,
            "plus_move": np.where((net_move > 0) & (up_move > 0), up_move, 0),
            "minus_move": np.where((net_move < 0) & (down_move > 0), down_move, 0),
        }

    @cached_property
    def obv_digits(self) -> np.ndarray:
        signed_volume = np.sign(self.step) * self.digits("volume")
        signed_volume[:, self._starts] = self._entry_states[OBV_SLOTS]
        self.states[OBV_SLOTS] = vectors.running_total(signed_volume, self.depth)
        return self.states[OBV_SLOTS]

    @cached_property
    def trend_line(self) -> dict[str, np.ndarray]:
        """Rolling least-squares regression of the close.

        The closes are first detrended by the latest price change, so the residuals are exactly
        zero when the closes are collinear.
        """
        window_size = REGRESSION_PERIOD
        xs = (window_size - 1) / 2 - np.arange(window_size)
        ss_x = (xs**2).sum()
        ys = list(self.earlier_closes(window_size, drift=self.step))
        intercept = sum(ys) / window_size
        detrended_slope = sum(x * y for x, y in zip(xs, ys)) / ss_x
        ss_residual = sum(
            (y - intercept - x * detrended_slope) ** 2 for x, y in zip(xs, ys)
        )
        slope = self.step + detrended_slope
        ss_explained = slope**2 * ss_x
        return {
            "slope": slope / TICKS_PER_PRICE,
            "excess": -(intercept + xs[0] * detrended_slope) / TICKS_PER_PRICE,
            "sigma": np.sqrt(ss_residual / window_size) / TICKS_PER_PRICE,
            "r2": vectors.safe_divide(
                ss_explained, ss_explained + ss_residual, if_zero=np.nan
            ),
        }

    def _smoothed(
        self, name: str, decay: np.ndarray, increment: np.ndarray
    ) -> np.ndarray:
        smoother = SMOOTHERS[name]
        slot = STATE_SLOTS[name]
        increment = np.where(self.position > smoother.delay, increment, 0)
        decay[self._starts], increment[self._starts] = 0, self._entry_states[slot]
        self.states[slot] = vectors.solve_linear_recurrence(decay, increment)
        is_warmed_up = self.position >= smoother.delay + smoother.period
        return np.where(is_warmed_up, self.states[slot], np.nan)


def propagate_states(
    partial_states: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    is_continuation: np.ndarray,
    level: int,
) -> np.ndarray:
    """Combine the partial states of consecutive segments of one series into cumulative states.

    Segment ``i`` spans positions ``start[i]`` to ``end[i]`` and ends in ``partial_states[:, i]``.
    Where ``is_continuation`` is set, its initial state was known only below ``level`` and zero was
    used for the rest. The recurrences are linear, so the missing contribution can be added
    afterwards. The result is correct up to ``level`` and zero above it.
    """
    states = partial_states.copy()
    for slot, smoother in enumerate(SMOOTHERS.values()):
        if smoother.level == level:
            decay = is_continuation * smoother.retained(start, end)
            states[slot] = vectors.solve_linear_recurrence(decay, partial_states[slot])
        elif smoother.level > level:
            states[slot] = 0
    if level == 1:
        states[OBV_SLOTS] = vectors.solve_linear_recurrence(
            is_continuation, partial_states[OBV_SLOTS]
        )
    return states


def _price(column: str, candles: CandleBatch) -> np.ndarray:
    return vectors.digits_to_float(candles.digits(column)) / TICKS_PER_PRICE


def _ema(period: int, candles: CandleBatch) -> np.ndarray:
    return (candles.close + candles.ema_gap(period)) / TICKS_PER_PRICE


def _rsi(candles: CandleBatch) -> np.ndarray:
    gain = candles.smooth("gain", np.maximum(candles.step, 0))
    loss = candles.smooth("loss", np.maximum(-candles.step, 0))
    return 100 * vectors.safe_divide(gain, gain + loss, if_zero=0.5)


def _stoch_rsi(candles: CandleBatch) -> np.ndarray:
    rsi = candles["rsi14"]
    rsi_min = vectors.rolling_reduce(np.minimum, rsi, PERIOD, candles.depth)
    rsi_range = vectors.rolling_reduce(np.maximum, rsi, PERIOD, candles.depth) - rsi_min
    return (rsi - rsi_min) / np.where(rsi_range < FLAT_RSI_RANGE, np.nan, rsi_range)


def _macd(candles: CandleBatch) -> np.ndarray:
    return (candles.ema_gap(MACD_FAST) - candles.ema_gap(MACD_SLOW)) / TICKS_PER_PRICE


def _smoothed_move(move: str, candles: CandleBatch) -> np.ndarray:
    return candles.smooth(move, candles.moves[move]) / TICKS_PER_PRICE


def _directional_index(move: str, candles: CandleBatch) -> np.ndarray:
    return 100 * vectors.safe_divide(
        _smoothed_move(move, candles), candles["atr14"], if_zero=0
    )


def _adx(candles: CandleBatch) -> np.ndarray:
    plus_di = candles["plus_di14"]
    minus_di = candles["minus_di14"]
    return candles.smooth(
        "dx",
        100
        * vectors.safe_divide(
            np.abs(plus_di - minus_di), plus_di + minus_di, if_zero=0
        ),
    )


def _bollinger_band(deviations: int, candles: CandleBatch) -> np.ndarray:
    mean, stddev = candles.band
    return mean + deviations * stddev


def _bollinger_width(candles: CandleBatch) -> np.ndarray:
    mean, stddev = candles.band
    return vectors.safe_divide(2 * BAND_DEVIATIONS * stddev, mean, if_zero=np.nan)


def _obv(candles: CandleBatch) -> np.ndarray:
    return vectors.digits_to_float(candles.obv_digits) / TICKS_PER_VOLUME


def _trend_line(part: str, candles: CandleBatch) -> np.ndarray:
    return candles.trend_line[part]


class Formula(NamedTuple):
    """The function that computes one indicator column, and its dependencies.

    ``level`` is the highest state level it depends on, or 0 if it is stateless. ``lookback`` is
    the number of preceding candles it reads in addition to that state.
    """

    evaluate: Callable[[CandleBatch], np.ndarray]
    level: int = 0
    lookback: int = 0
    reads: tuple[str, ...] = ("close_price",)


_RANGE_COLUMNS = ("high_price", "low_price", "close_price")
_FLOW_COLUMNS = ("close_price", "volume")

FORMULAS = {
    "price": Formula(partial(_price, "close_price")),
    "high": Formula(partial(_price, "high_price"), reads=("high_price",)),
    "low": Formula(partial(_price, "low_price"), reads=("low_price",)),
    "sma14": Formula(partial(_bollinger_band, 0), lookback=PERIOD - 1),
    **{
        f"ema{period}": Formula(partial(_ema, period), level=1)
        for period in EMA_PERIODS
    },
    "rsi14": Formula(_rsi, level=1),
    "stoch_rsi": Formula(_stoch_rsi, level=1, lookback=PERIOD - 1),
    "macd": Formula(_macd, level=1),
    "macd_signal": Formula(
        lambda candles: candles.smooth("macd", candles["macd"]), level=2
    ),
    "macd_hist": Formula(
        lambda candles: candles["macd"] - candles["macd_signal"], level=2
    ),
    "atr14": Formula(
        partial(_smoothed_move, "true_range"), level=1, reads=_RANGE_COLUMNS
    ),
    "plus_di14": Formula(
        partial(_directional_index, "plus_move"), level=1, reads=_RANGE_COLUMNS
    ),
    "minus_di14": Formula(
        partial(_directional_index, "minus_move"), level=1, reads=_RANGE_COLUMNS
    ),
    "adx14": Formula(_adx, level=2, reads=_RANGE_COLUMNS),
    "bb_up14": Formula(partial(_bollinger_band, BAND_DEVIATIONS), lookback=PERIOD - 1),
    "bb_down14": Formula(
        partial(_bollinger_band, -BAND_DEVIATIONS), lookback=PERIOD - 1
    ),
    "bb_width": Formula(_bollinger_width, lookback=PERIOD - 1),
    "obv": Formula(_obv, level=1, reads=_FLOW_COLUMNS),
    **{
        part: Formula(partial(_trend_line, part), lookback=REGRESSION_PERIOD - 1)
        for part in ("slope", "excess", "sigma", "r2")
    },
}
