from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from tests.support import (
    column,
)
from wickwork.sources import tables
from wickwork.strategy import Strategy


def test_strategy_from_json_preserves_precision():
    strategy = Strategy.from_json(
        '{"least_edge": 1.1, "confidence_band": [0.1, 0.7], "horizon": 6}'
    )
    band = (Fraction(1, 10), Fraction(7, 10))
    assert strategy == Strategy(
        least_edge=Decimal("1.1"), confidence_band=band, horizon=6
    )
