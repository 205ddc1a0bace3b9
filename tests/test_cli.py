"""The command-line entry point runs whole jobs in a process of its own."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args: str) -> None:
    env = dict(os.environ, PYTHONPATH=REPO)
    subprocess.run([sys.executable, "-m", "lendlake.cli", *args], check=True, env=env, cwd=REPO, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)


def test_applications_and_calls_jobs_from_the_command_line(spark, sf0001, scratch_dir):
    run_cli("applications-etl", os.path.join(sf0001, "loan_applications.parquet"), f"{scratch_dir}/apps")
    run_cli("calls-all", os.path.join(sf0001, "call_records.parquet"), f"{scratch_dir}/calls")
    for name in ["cleaned", "dm_region", "dm_product_risk", "dm_decision_channel", "quality_report"]:
        assert os.path.isdir(f"{scratch_dir}/apps/{name}")
    assert spark.read.parquet(f"{scratch_dir}/apps/cleaned").count() == spark.read.parquet(
        os.path.join(sf0001, "loan_applications.parquet")).count()
    table = spark.read.parquet(f"{scratch_dir}/calls/calls")
    assert spark.read.parquet(f"{scratch_dir}/calls/snapshot").count() == table.count()
    assert os.path.isdir(f"{scratch_dir}/calls/dashboard/by_region")


def test_stream_command_counts_a_call_drop(spark, sf0001, scratch_dir):
    from lendlake.plans.inputs import raw_calls
    from lendlake.sources.tables import write_csv

    lines = raw_calls(spark, sf0001)
    write_csv(lines.repartition(2), f"{scratch_dir}/drop")
    run_cli("stream", "call-status-counts", f"{scratch_dir}/counts", f"{scratch_dir}/ck", "--call-drop", f"{scratch_dir}/drop")
    counts = spark.read.parquet(f"{scratch_dir}/counts")
    assert counts.groupBy().sum("lines_count").collect()[0][0] == lines.count()
