"""The command-line entry point lists the jobs and stores a job's result."""

from __future__ import annotations

import subprocess
import sys

from haulstar import runs
from haulstar.__main__ import jobs, main


def test_lists_every_job():
    listed = subprocess.run([sys.executable, "-m", "haulstar", "--list"], capture_output=True,
                            text=True, check=True, cwd=str(__import__("pathlib").Path(__file__).parents[1]))
    names = listed.stdout.split()
    assert "fact_shipment" in names and "route_sla_ranking" in names and "stream_facility_daily_sla" in names
    assert set(names) == set(jobs())


def test_stores_a_result(spark, sf001, tmp_path):
    out = str(tmp_path / "ranking")
    assert main(["route_sla_ranking", sf001, "--out", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == runs.route_sla_ranking(spark, sf001).columns
    assert stored.count() == runs.route_sla_ranking(spark, sf001).count() > 0
