from __future__ import annotations

import pytest

from tests.support import make_candle, column, write_source
from wickwork import __main__ as command_line
from wickwork.jobs import get_all_jobs


def test_cli_options_are_passed_to_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda master, settings: spark)
    rows = [
        make_candle(offset, offset + 1, symbol_id=symbol_id)
        for offset in range(3)
        for symbol_id in (1, 2)
    ]
    source = write_source(tmp_path / "source", fact_kline=rows)
    output = str(tmp_path / "slice")
    options = ["--pairs", "BBB", "--end", "2024-08-01T02:00", "--output", output]
    command_line.main(["slice_series", source, *options])
    assert column(spark.read.parquet(output), "close_price") == [1, 2]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
