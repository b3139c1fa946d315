from __future__ import annotations

from decimal import Decimal
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wickwork.functions import vectors

WIDE_DECIMAL = pa.decimal128(38, 0)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 0.5, 13 / 14, 1]), st.floats(0, 1e6)), min_size=1
    )
)
def test_linear_recurrence_matches_iterative_result(steps):
    expected = list(
        accumulate(steps, lambda acc, step: step[0] * acc + step[1], initial=0.0)
    )
    assert vectors.solve_linear_recurrence(*np.array(steps).T) == pytest.approx(
        expected[1:], rel=1e-12
    )


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(-9, 9), min_size=1), min_size=1), st.integers(1, 12)
)
def test_rolling_windows_do_not_cross_series_boundaries(all_series, window_size):
    values = np.concatenate(all_series).astype(float)
    positions = np.concatenate([np.arange(len(series)) for series in all_series])
    expected = [
        sum(series[end - window_size : end]) if end >= window_size else np.nan
        for series in all_series
        for end in range(1, len(series) + 1)
    ]
    np.testing.assert_array_equal(
        vectors.rolling_reduce(np.add, values, window_size, positions), expected
    )


@hypothesis_settings
@given(st.lists(st.integers(-(10**36), 10**36), min_size=2, max_size=50))
def test_digit_sums_are_exact(numbers):
    sliced = pa.array(map(Decimal, numbers), WIDE_DECIMAL).slice(1)
    sums = np.cumsum(vectors.to_digits(sliced), axis=1)
    expected = list(accumulate(numbers[1:]))
    assert [
        sum(int(d) << 16 * n for n, d in enumerate(digits)) for digits in sums.T
    ] == expected
    assert vectors.digits_to_float(sums) == pytest.approx(
        list(map(float, expected)), rel=1e-14
    )
