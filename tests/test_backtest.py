from __future__ import annotations

import pytest

from tests.support import (
    column,
    collect_records,
    result,
    signal,
    write_source,
)
from wickwork.plans import performance
from wickwork.sources import tables

# Each case: side, candles as (offset, close, high, low), and expected result with confirmation hour.
OUTCOME_CASES = [
    ("BUY", [(0, 102, 103, 99), (1, 103, 104, 101)], ("WIN", 104, 4, 2)),
    ("BUY", [(0, 99, 101, 98), (1, 104, 105, 99)], ("LOSS", 98, -2, 1)),
    ("BUY", [(0, 100, 105, 97)], ("LOSS", 98, -2, 1)),
    (
        "BUY",
        [(0, 100, 101, 99), (1, 101, 102, 99), (2, 109, 110, 100)],
        ("EXPIRED", 101, 1, 2),
    ),
    ("BUY", [(-1, 100, 110, 90), (50, 109, 110, 100)], ("EXPIRED", 100, 0, 2)),
    ("BUY", [(0, 100, 101, 99)], None),
    ("SELL", [(0, 97, 101, 95)], ("WIN", 96, 4, 1)),
]


def test_equity_curve_and_summary_match_hand_computed_values(spark, tmp_path):
    trade_pnls = [-2.0, 4.0, -2.0, -2.0, 4.0]
    source = write_source(
        tmp_path,
        fact_prediction=[signal(hour) for hour in range(5)],
        fact_prediction_result=[
            result(hour + 1, pnl, hour + 2) for hour, pnl in enumerate(trade_pnls)
        ],
    )
    equity_df = performance.portfolio_equity(spark, source)
    assert column(equity_df, "equity", "trade_no") == [98, 102, 100, 98, 102]
    assert column(equity_df, "open_trades", "trade_no") == [2, 2, 2, 1, 0]

    (summary,) = collect_records(performance.survivability(spark, source))
    expected = {
        "win_rate": 0.4,
        "expectancy": 0.4,
        "worst_drawdown": -4 / 102,
        "longest_losing_run": 2,
    }
    assert {name: summary[name] for name in expected} == pytest.approx(expected)
