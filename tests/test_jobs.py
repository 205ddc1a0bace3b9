"""Batch jobs: written outputs, reruns that replace them, round trips and incremental reads."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from lendlake.operators import applications as apps
from lendlake.operators import calls as calls_ops
from lendlake.operators import messages as msg_ops
from lendlake.operators import quality
from lendlake.plans import applications_sql, jobs
from lendlake.plans.inputs import call_reloads, raw_applications, raw_calls, topic_records
from lendlake.sources.kafka import append_topic_files, read_topic_files
from tests.compare import assert_same, normalized


def rows(df):
    return normalized(df.collect())


def test_batch_etl_writes_every_output_and_reruns(spark, sf0001, scratch_dir):
    raw = raw_applications(spark, sf0001)
    out = os.path.join(scratch_dir, "etl")
    first = jobs.applications_batch_etl(raw, out)
    for name in ["cleaned", "dm_region", "dm_product_risk", "dm_decision_channel", "quality_report"]:
        assert os.path.isdir(os.path.join(out, name)), name
    assert first["cleaned"].count() == raw.count()
    assert_same(first["dm_region"], sf0001, applications_sql.DM_REGION_SQL)
    assert_same(first["dm_product_risk"], sf0001, applications_sql.DM_PRODUCT_RISK_SQL)
    assert_same(first["dm_decision_channel"], sf0001, applications_sql.DM_DECISION_CHANNEL_SQL)
    assert_same(first["quality_report"], sf0001, applications_sql.APPLICATIONS_QUALITY_REPORT_SQL)
    assert len(glob.glob(os.path.join(out, "quality_report", "part-*.csv"))) == 1
    before = rows(first["dm_region"])
    second = jobs.applications_batch_etl(raw, out)
    assert rows(second["dm_region"]) == before
    assert second["cleaned"].count() == raw.count()


def test_quality_report_on_empty_input_has_nine_zero_rows(spark):
    empty = spark.createDataFrame([], raw_applications_schema(spark))
    report_rows = quality.applications_quality_report(apps.type_applications(empty)).collect()
    report = {r.metric_name: r.metric_value for r in report_rows}
    assert len(report) == 9
    assert report["input_rows"] == "0" and report["duplicate_application_id"] == "0"
    assert report["min_event_time"] is None and report["max_event_time"] is None


def raw_applications_schema(spark):
    from lendlake.schemas import APPLICATION_TEXT_SCHEMA

    return APPLICATION_TEXT_SCHEMA


def test_keyed_load_snapshot_and_dashboard(spark, sf0001, scratch_dir):
    raw = raw_calls(spark, sf0001)
    table = jobs.calls_keyed_load(raw, f"{scratch_dir}/calls", f"{scratch_dir}/rejected")
    assert table.count() == table.select("call_id").distinct().count()
    assert spark.read.parquet(f"{scratch_dir}/rejected").count() > 0
    snapshot = jobs.calls_snapshot_export(table, f"{scratch_dir}/snapshot")
    assert rows(snapshot) == rows(table)
    again = jobs.calls_snapshot_export(table, f"{scratch_dir}/snapshot")
    assert again.count() == table.count()
    stacked = jobs.calls_dashboard_refresh(table, f"{scratch_dir}/dashboard")
    for chart in calls_ops.DASHBOARD_CHARTS:
        assert os.path.isdir(f"{scratch_dir}/dashboard/{chart}")
    total = stacked.where("chart = 'total'").collect()[0]["calls_count"]
    assert total == table.count()


def test_key_check_fails_on_duplicates(spark):
    dup = spark.createDataFrame([("k1",), ("k1",)], "call_id string")
    with pytest.raises(jobs.KeyViolation):
        jobs.check_unique_key(dup)


def test_reload_upsert_is_idempotent_and_logs_files(spark, sf0001, scratch_dir):
    table = jobs.calls_keyed_load(raw_calls(spark, sf0001), f"{scratch_dir}/calls", f"{scratch_dir}/rejected")
    reloads = call_reloads(spark, sf0001)
    merged = jobs.calls_reload_upsert(table, reloads, f"{scratch_dir}/m1")
    first = rows(merged)
    rerun = jobs.calls_reload_upsert(table, reloads, f"{scratch_dir}/m2")
    assert rows(rerun) == first
    log = spark.read.parquet(f"{scratch_dir}/m1/applied_files")
    assert log.count() == reloads.select("file_name").distinct().count()
    assert merged.count() == merged.select("call_id").distinct().count()


def test_flatten_job_writes_flat_and_quarantine(spark, sf0001, scratch_dir):
    records = topic_records(spark, sf0001)
    flat = jobs.messages_flatten_job(records, scratch_dir)
    assert rows(flat) == rows(msg_ops.flat_layer(records))
    quarantine = spark.read.parquet(f"{scratch_dir}/kafka_quarantine")
    assert rows(quarantine) == rows(msg_ops.parse_quarantine(msg_ops.parse_messages(records)))
    marts = jobs.message_analytics_job(f"{scratch_dir}/kafka_flat", f"{scratch_dir}/analytics")
    assert marts["kafka_quality_report"].count() == 5
    assert len(glob.glob(f"{scratch_dir}/analytics/kafka_quality_report/part-*.csv")) == 1


def test_publish_then_flatten_gives_one_row_per_line(spark, sf0001, scratch_dir):
    typed = apps.type_applications(raw_applications(spark, sf0001))
    topic = f"{scratch_dir}/topic"
    sent = jobs.publish_messages(typed, lambda r: append_topic_files(r, topic))
    landed = read_topic_files(spark, topic)
    assert landed.count() == typed.count() == sent.count()
    assert landed.where(F.col("key").isNotNull()).count() == 0
    assert msg_ops.flat_layer(landed).count() == typed.count()
    # A rerun appends the same messages again.
    jobs.publish_messages(typed, lambda r: append_topic_files(r, topic))
    assert read_topic_files(spark, topic).count() == 2 * typed.count()


def test_encoded_message_round_trip(spark):
    typed = spark.createDataFrame(
        # Made-up application lines for the test, one with NULL fields and non-ASCII text.
        [("a1", "2026-05-01 10:00:00", "cust_1", "DE-NW", "mortgage", "1000.75", "12", "700", "medium",
          "approved", "1000.75", "web", "true", "30"),
         ("a2", None, None, "Zürich", None, None, None, None, None, "pending", None, None, None, None)],
        raw_applications_schema(spark),
    )
    encoded = msg_ops.encode_messages(apps.type_applications(typed)).collect()
    assert "Zürich" in encoded[1]["value"]
    back = {r.application_id: r for r in msg_ops.flatten_messages(
        msg_ops.parse_messages(spark.createDataFrame([(e.value.encode(),) for e in encoded], "value binary"))
    ).collect()}
    assert back["a1"].amount == 1000 and back["a1"].score == 700 and back["a1"].document_status == "verified"
    assert back["a1"].submitted_at == "2026-05-01T10:00:00Z"
    assert back["a2"].customer_id is None and back["a2"].region_code == "Zürich"
    assert back["a2"].document_status == "pending"


def test_offset_range_reads_are_disjoint_and_complete(spark, sf0001, scratch_dir):
    records = topic_records(spark, sf0001)
    state = f"{scratch_dir}/offsets"
    earlier = records.where(F.col("offset") < 40)
    first = jobs.messages_offset_range_read(earlier, state, f"{scratch_dir}/run1")
    stored = jobs.load_offsets(spark, state)
    assert stored == {r["partition"]: r["m"] + 1 for r in earlier.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    second = jobs.messages_offset_range_read(records, state, f"{scratch_dir}/run2")
    a, b = positions(first), positions(second)
    assert not (a & b)
    assert a | b == positions(records)


def positions(df):
    return {(r.partition, r.offset) for r in df.select("partition", "offset").collect()}


def test_whole_call_and_message_flows(spark, sf0001, scratch_dir):
    calls_out = jobs.calls_load_snapshot_dashboard(raw_calls(spark, sf0001), f"{scratch_dir}/calls_flow")
    assert calls_out["snapshot"].count() == calls_out["calls"].count()
    assert calls_out["dashboard"].where("chart = 'total'").collect()[0]["calls_count"] == calls_out["calls"].count()
    msgs_out = jobs.messages_consume(topic_records(spark, sf0001), f"{scratch_dir}/msg_flow")
    flat_rows = msgs_out["kafka_flat"].count()
    report = {r.metric_name: r.metric_value for r in msgs_out["kafka_quality_report"].collect()}
    assert report["flat_rows_count"] == str(flat_rows)
