"""Vectorised operations for indicators: recurrences, rolling windows and exact decimals.

Arrays hold multiple series concatenated along the last axis. ``segment_offset`` is the number of
preceding rows that belong to the same series. NaN represents a missing value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_DIGIT_BITS = 16
_DIGIT_BASE = 2**_DIGIT_BITS
DECIMAL_DIGITS = 128 // _DIGIT_BITS


def solve_linear_recurrence(decay: np.ndarray, increment: np.ndarray) -> np.ndarray:
    """Solve ``y[t] = decay[t] * y[t - 1] + increment[t]``; a zero in ``decay`` resets the state.

    Uses a parallel prefix scan (Hillis and Steele, 1986), which takes a logarithmic number of
    array operations instead of a Python loop over the rows.
    """
    decay = decay.astype(float)
    values = increment.astype(float)
    stride = 1
    while stride < len(decay) and decay[stride:].any():
        values[..., stride:] += decay[stride:] * values[..., :-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return values


def running_total(values: np.ndarray, segment_offset: np.ndarray) -> np.ndarray:
    """Return the cumulative sum per series. Intended only for integers, where it is exact."""
    totals = np.cumsum(values, axis=-1)
    return totals - np.take(
        totals - values, np.arange(len(segment_offset)) - segment_offset, axis=-1
    )


def lag(values: np.ndarray, periods: int, segment_offset: np.ndarray) -> np.ndarray:
    """Return the value ``periods`` rows earlier in the same series."""
    shifted = np.roll(values, periods, axis=-1)
    shifted[..., np.flatnonzero(segment_offset < periods)] = np.nan
    return shifted


def rolling_reduce(
    ufunc: np.ufunc, values: np.ndarray, window_size: int, segment_offset: np.ndarray
) -> np.ndarray:
    """Reduce each trailing window with ``ufunc``; NaN if it is incomplete or contains NaN."""
    if window_size == 1:
        return values
    half_result = rolling_reduce(ufunc, values, window_size // 2, segment_offset)
    result = ufunc(half_result, lag(half_result, window_size // 2, segment_offset))
    return (
        ufunc(result, lag(values, window_size - 1, segment_offset))
        if window_size % 2
        else result
    )


def safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, if_zero: float
) -> np.ndarray:
    quotient = np.full(len(denominator), if_zero, dtype=float)
    return np.divide(numerator, denominator, out=quotient, where=denominator != 0)


def to_digits(decimals: pa.Decimal128Array) -> np.ndarray:
    """Split each unscaled value into eight base-65536 digits, least significant first.

    A double holds a sum of 2**37 such digits without rounding, so adding and subtracting digit by
    digit is exact.
    """
    words = np.frombuffer(decimals.buffers()[1], "<u2")
    words = words[decimals.offset * DECIMAL_DIGITS :][: len(decimals) * DECIMAL_DIGITS]
    words = words.reshape(-1, DECIMAL_DIGITS).T
    digits = words.astype(float, order="C")
    digits[-1] = words[-1].astype(np.int16)
    return digits


def digits_to_float(digits: np.ndarray) -> np.ndarray:
    """Convert digits to unscaled values, rounded to doubles. Sign and zero are always exact."""
    values = digits[-1]
    for digit in digits[-2::-1]:
        values = values * _DIGIT_BASE + digit
    return values
