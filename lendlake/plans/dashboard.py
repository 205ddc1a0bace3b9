"""The call-center dashboard, brought up to date after call files are delivered again.

Each run reads the state folder of the run before it and writes a new one, so
a run that failed can simply be started again. A state folder holds:

* ``totals``: the charts' totals;
* ``lines``: for every call delivered again so far, the line that holds now;
* ``applied_files``: the files merged so far;
* one table per chart, and all charts stacked in ``dashboard``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators import calls as calls_ops
from lendlake.operators.dashboard import added_totals, chart_rows, chart_totals
from lendlake.sources.tables import read_parquet, write_parquet


def _write_charts(totals: DataFrame, folder: str) -> DataFrame:
    write_parquet(totals, f"{folder}/totals")
    stored = read_parquet(totals.sparkSession, f"{folder}/totals")
    write_parquet(chart_rows(stored), f"{folder}/dashboard")
    stacked = read_parquet(totals.sparkSession, f"{folder}/dashboard")
    for chart in calls_ops.DASHBOARD_CHARTS:
        write_parquet(calls_ops.chart_table(stacked, chart), f"{folder}/{chart}")
    return stacked


def start_dashboard(table: DataFrame, reloads: DataFrame, folder: str) -> DataFrame:
    """Counts the whole call table once and stores the first state; of ``reloads`` only the columns matter."""
    write_parquet(calls_ops.winning_lines(reloads).limit(0), f"{folder}/lines")
    write_parquet(reloads.select("file_name", "loaded_at").limit(0), f"{folder}/applied_files")
    return _write_charts(added_totals(chart_totals(table)), folder)


def apply_files(table: DataFrame, reloads: DataFrame, previous: str, folder: str) -> DataFrame:
    """Merges delivered files into the charts by the calls they change; returns the stacked charts.

    ``table`` is the call table as first loaded, without any later file. Of a
    call's lines that of the newest file holds, whatever the order in which the
    files come, so files may come late or twice.
    """
    spark = table.sparkSession
    lines = read_parquet(spark, f"{previous}/lines")
    write_parquet(calls_ops.winning_lines(reloads), f"{folder}/delivered")
    delivered = read_parquet(spark, f"{folder}/delivered")
    ids = delivered.select("call_id")

    replaced = lines.join(ids, "call_id", "left_semi")
    write_parquet(calls_ops.winning_lines(replaced.unionByName(delivered)), f"{folder}/changed")
    changed = read_parquet(spark, f"{folder}/changed")
    first_loaded = table.join(ids.join(lines, "call_id", "left_anti"), "call_id", "left_semi")

    totals = added_totals(
        read_parquet(spark, f"{previous}/totals"),
        chart_totals(calls_ops.with_stored_duration(changed)),
        chart_totals(calls_ops.with_stored_duration(replaced), -1),
        chart_totals(first_loaded, -1),
    )
    write_parquet(lines.join(ids, "call_id", "left_anti").unionByName(changed), f"{folder}/lines")
    files = read_parquet(spark, f"{previous}/applied_files").unionByName(reloads.select("file_name", "loaded_at"))
    write_parquet(files.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at")), f"{folder}/applied_files")
    return _write_charts(totals, folder)
