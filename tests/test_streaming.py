"""Streaming jobs: processing in several batches and across a restart gives the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendlake.operators import messages as msg_ops
from lendlake.plans.inputs import raw_calls, topic_records
from lendlake.sources.kafka import read_topic_files_stream
from lendlake.streaming import jobs
from lendlake.streaming.runs import call_lines_stream
from tests.compare import normalized

PARTS = 4


def land_in_time_order(df, order_col, folder, parts, first, last):
    """Write slices ``first..last`` of ``df`` (cut into ``parts`` ranges of ``order_col``) as separate files."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(first, last + 1):
        ranked.where(F.col("_slice") == i + 1).drop("_slice", "_order").coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return normalized(df.collect())


def run_to_end(query):
    query.awaitTermination()
    assert query.exception() is None


def test_topic_streams_survive_a_restart(spark, sf0001, scratch_dir):
    records = topic_records(spark, sf0001)
    folder = os.path.join(scratch_dir, "topic")
    out = os.path.join(scratch_dir, "out")
    starts = {
        "flat": lambda s: jobs.start_flatten(s, f"{out}/flat", f"{out}/quarantine", f"{out}/ck_flat"),
        "mart": lambda s: jobs.start_message_mart(s, f"{out}/mart", f"{out}/ck_mart"),
        "hourly": lambda s: jobs.start_hourly_decisions(s, f"{out}/hourly", f"{out}/ck_hourly"),
        "dedup": lambda s: jobs.start_dedup(s, f"{out}/dedup", f"{out}/ck_dedup"),
    }
    land_in_time_order(records, "timestamp", folder, PARTS, 0, 1)
    for start in starts.values():
        run_to_end(start(read_topic_files_stream(spark, folder, max_files_per_trigger=1)))
    land_in_time_order(records, "timestamp", folder, PARTS, 2, 3)
    for start in starts.values():
        run_to_end(start(read_topic_files_stream(spark, folder, max_files_per_trigger=1)))

    expected_flat = msg_ops.flatten_messages(msg_ops.parse_messages(records), keep=["partition", "offset"])
    assert rows(jobs.read_appended(spark, f"{out}/flat")) == rows(expected_flat)
    expected_quarantine = msg_ops.parse_quarantine(msg_ops.parse_messages(records))
    assert rows(jobs.read_appended(spark, f"{out}/quarantine")) == rows(expected_quarantine)
    assert rows(spark.read.parquet(f"{out}/mart")) == rows(msg_ops.message_analytics(msg_ops.flat_layer(records)))
    expected_hourly = msg_ops.hourly_decisions(msg_ops.parse_messages(records))
    assert rows(spark.read.parquet(f"{out}/hourly")) == rows(expected_hourly)
    expected_firsts = msg_ops.first_per_application(msg_ops.parse_messages(records))
    assert rows(jobs.read_firsts(spark, f"{out}/dedup")) == rows(expected_firsts)


def test_call_status_counts_count_each_line_once_across_restarts(spark, sf0001, scratch_dir):
    lines = raw_calls(spark, sf0001).withColumn("_order", F.monotonically_increasing_id())
    folder = os.path.join(scratch_dir, "drop")
    out = os.path.join(scratch_dir, "out")
    land_in_time_order(lines, "_order", folder, PARTS, 0, 2)
    run_to_end(jobs.start_call_status_counts(
        call_lines_stream(spark, folder, max_files_per_trigger=1), f"{out}/t", f"{out}/ck"))
    land_in_time_order(lines, "_order", folder, PARTS, 3, 3)
    run_to_end(jobs.start_call_status_counts(
        call_lines_stream(spark, folder, max_files_per_trigger=1), f"{out}/t", f"{out}/ck"))
    # Rerunning with nothing new leaves the counts as they are.
    run_to_end(jobs.start_call_status_counts(
        call_lines_stream(spark, folder), f"{out}/t", f"{out}/ck"))
    expected = raw_calls(spark, sf0001).groupBy("region_code", "call_status").count()
    assert rows(spark.read.parquet(f"{out}/t")) == rows(expected)


def test_call_status_counts_over_a_csv_drop(spark, sf0001, scratch_dir):
    from lendlake.sources.tables import write_csv

    lines = raw_calls(spark, sf0001)
    drop = os.path.join(scratch_dir, "drop")
    write_csv(lines.repartition(3), drop)
    out = os.path.join(scratch_dir, "out")
    run_to_end(jobs.start_call_status_counts(
        call_lines_stream(spark, drop, max_files_per_trigger=1, file_format="csv"), f"{out}/t", f"{out}/ck"))
    expected = lines.groupBy("region_code", "call_status").count()
    assert rows(spark.read.parquet(f"{out}/t")) == rows(expected)
