"""The command-line entry point."""

import os

from donorlens.__main__ import available_jobs, main


def test_every_registered_style_job_is_available():
    names = available_jobs()
    for name in ("annual_contributions", "full_refresh", "party_trend", "stream_annual_contributions"):
        assert name in names
    assert "read_table" not in names and "register_views" not in names


def test_cli_writes_a_result(spark, sf_dir, scratch_dir):
    out = os.path.join(scratch_dir, "trend")
    assert main(["party_trend", sf_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() > 0
