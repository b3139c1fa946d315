"""Shared column expressions: comparisons, exact decimal arithmetic and evaluation order."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    when,
    zeroifnull,
)

# Relative tolerance within which computed values are treated as equal.
TOLERANCE = 1e-9

# A column name or a numeric literal. Comparisons are built as SQL strings because a rule table
# needs hundreds of them and every Column operation is a call into the JVM.
Operand = str | float


def above(left: Operand, right: Operand, tolerance: float = TOLERANCE) -> Column:
    """Check that ``left > right`` by more than the relative tolerance; null if either is null."""
    return _compare_gap(left, right, ">", tolerance)


def below(left: Operand, right: Operand, tolerance: float = TOLERANCE) -> Column:
    return _compare_gap(right, left, ">", tolerance)


def at_least(left: Operand, right: Operand, tolerance: float = TOLERANCE) -> Column:
    return _compare_gap(right, left, "<=", tolerance)


def at_most(left: Operand, right: Operand, tolerance: float = TOLERANCE) -> Column:
    return _compare_gap(left, right, "<=", tolerance)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to the bounds. Expects non-null input, as null would become ``upper``."""
    return greatest(lit(float(lower)), least(lit(float(upper)), value))


def append_null(array: Column | str) -> Column:
    """Append a null element, which acts as the grand-total group after exploding the array."""
    return concat(array, F.array(lit(None)))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_present(columns: Iterable[str]) -> Column:
    return all_of(isnotnull(column) for column in columns)


def count_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow in exact ratio comparisons."""
    left, right = (
        col(count) if isinstance(count, str) else count for count in (left, right)
    )
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return an exact sort key for ``numerator / denominator``, for integers below 10**30.

    Uses long division to 64 decimal places, enough to distinguish any two unequal such ratios.
    """
    remainder = numerator.cast("decimal(30,0)")
    denominator = denominator.cast("decimal(30,0)")
    digits = []
    for _ in range(9):
        digits.append(call_function("div", remainder, denominator))
        remainder = remainder % denominator * 10**8
    return F.array(*digits)


def share_at_least(count: Column, total: Column, min_share: Fraction) -> Column:
    """Check ``count / total >= min_share`` for two counts, without rounding."""
    return count * min_share.denominator >= total * min_share.numerator


def amount_at_least(amount: Column, factor: Fraction, base: Column) -> Column:
    """Check ``amount >= factor * base`` for two decimals, without rounding.

    Spark reduces the scale when it multiplies a 38-digit decimal. Near-ties are therefore resolved
    by multiplying the integer and fractional parts separately, which is exact but slow.
    """
    numerator = factor.numerator
    denominator = factor.denominator
    approx_diff = amount * denominator - base * numerator
    integer_diff = floor(amount) * denominator - floor(base) * numerator
    exact_result = integer_diff >= ceil(
        pmod(base, 1) * numerator - pmod(amount, 1) * denominator
    )
    return when(F.abs(approx_diff) > Decimal("0.0001"), approx_diff > 0).otherwise(
        exact_result
    )


def add_amounts(left: Column, right: Column) -> Column:
    """Add two volumes, preserving their decimal type and treating null as zero.

    Spark would reduce the scale by one to allow for a carry, which is unnecessary below 10**19.
    """
    left = zeroifnull(left)
    right = zeroifnull(right)
    exact_sum = left.try_cast("decimal(37,18)") + right.try_cast("decimal(37,18)")
    return coalesce(exact_sum, (left + right).cast("decimal(38,18)"))


def prevent_inlining(value: Column) -> Column:
    """Wrap the expression so the optimizer cannot inline it into every downstream filter."""
    return explode(F.array(value))


def _compare_gap(
    left: Operand, right: Operand, comparison_op: str, tolerance: float
) -> Column:
    left, right = (
        side if isinstance(side, str) else f"{float(side)}D" for side in (left, right)
    )
    return expr(
        f"{left} - {right} {comparison_op} {tolerance}D * greatest(abs({left}), abs({right}))"
    )
