"""The job catalogue and the command line."""

import os

import pyarrow.parquet as pq

from tidewater.__main__ import main
from tidewater.jobs import catalogue


def test_catalogue_is_complete():
    jobs = catalogue()
    assert len(jobs) == 82
    assert all(callable(f) for f in jobs.values())
    assert jobs["word_count"].__name__ == "word_count"


def test_command_line_runs_a_job(spark, data_dir, tmp_path, capsys):
    assert main(["--list"]) == 0
    assert "temperature_alerts" in capsys.readouterr().out.split()
    out = str(tmp_path / "alerts")
    assert main(["temperature_alerts", os.path.join(data_dir, "sf0.001"), out]) == 0
    table = pq.read_table(out).to_pandas()
    assert list(table.columns) == ["key", "window_start_ms", "max_temp"]
    assert (table["max_temp"] > 20).all() and len(table) > 0
