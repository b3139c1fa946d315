"""Test physical plan properties that affect cluster performance but not query results."""

from __future__ import annotations

import pytest

from wickwork.jobs import get_all_jobs


@pytest.fixture
def plan_of(spark, awkward_source, capsys):
    def explain_job(job_name: str) -> str:
        get_all_jobs()[job_name](spark, awkward_source).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "name",
    ["news_price_reaction"],
)
def test_range_and_subset_joins_are_equi_joins(plan_of, name):
    plan = plan_of(name)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_indicator_scan_prunes_unused_columns(plan_of):
    plan = plan_of("macd_lines")
    assert "close_price" in plan and "high_price" not in plan and "volume" not in plan


def test_slice_series_pushes_down_filters(plan_of):
    scans = [
        line for line in plan_of("slice_series").splitlines() if "PushedFilters" in line
    ]
    candle_scans = [line for line in scans if "LessThan(open_time" in line]
    assert candle_scans and all("In(symbol_id" in line for line in candle_scans)
