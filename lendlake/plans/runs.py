"""Runs of the batch jobs over a data root.

Each run writes into a new folder under the session's shared folder
(``spark.checkpoint.dir``) and returns its main output read back, so the
returned rows are exactly what the job wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators.applications import type_applications
from lendlake.operators.calls import keyed_calls
from lendlake.operators.timelines import daily_client_sketches, distinct_clients
from lendlake.plans import applications, dashboard, jobs, timelines
from lendlake.plans.inputs import call_reloads, raw_applications, raw_calls, topic_records
from lendlake.session import run_dir
from lendlake.sources.kafka import append_topic_files
from lendlake.sources.tables import read_parquet, write_csv_single, write_parquet


def applications_batch_etl(spark: SparkSession, root: str) -> DataFrame:
    """The whole applications batch job; returns the typed layer it wrote."""
    out = run_dir(spark, "applications_batch_etl")
    return jobs.applications_batch_etl(raw_applications(spark, root), out)["cleaned"]


def _written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet into a new run folder and read back."""
    path = f"{run_dir(frame.sparkSession, name)}/{name}"
    write_parquet(frame, path)
    return read_parquet(frame.sparkSession, path)


def dm_region(spark: SparkSession, root: str) -> DataFrame:
    """The regional mart, written and read back."""
    return _written(applications.dm_region(spark, root), "dm_region")


def dm_product_risk(spark: SparkSession, root: str) -> DataFrame:
    """The product and risk mart, written and read back."""
    return _written(applications.dm_product_risk(spark, root), "dm_product_risk")


def dm_decision_channel(spark: SparkSession, root: str) -> DataFrame:
    """The channel and decision mart, written and read back."""
    return _written(applications.dm_decision_channel(spark, root), "dm_decision_channel")


def _report_written(report: DataFrame, name: str) -> DataFrame:
    """A quality report written as one header CSV file and read back."""
    path = f"{run_dir(report.sparkSession, name)}/{name}"
    write_csv_single(report, path)
    return report.sparkSession.read.option("header", True).schema("metric_name string, metric_value string").csv(path)


def applications_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality report of the applications, written and read back."""
    return _report_written(applications.applications_quality_report(spark, root), "quality_report")


def applications_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated applications layer, written and read back."""
    out = run_dir(spark, "applications_latest_version")
    return jobs.applications_latest_version_job(raw_applications(spark, root), f"{out}/latest")


def applications_curated_layer(spark: SparkSession, root: str) -> DataFrame:
    """The curated applications layer, written beside its quarantine and read back."""
    return jobs.applications_curated_layer(raw_applications(spark, root), run_dir(spark, "applications_curated_layer"))


def applications_marts_stacked(spark: SparkSession, root: str) -> DataFrame:
    """The three marts stacked in one table, written and read back."""
    out = run_dir(spark, "applications_marts_stacked")
    return jobs.applications_marts_stacked(applications.typed(spark, root), f"{out}/marts")


def messages_application_history(spark: SparkSession, root: str) -> DataFrame:
    """The history table of the applications on the topic, written and read back."""
    return _written(timelines.messages_application_history(spark, root), "messages_application_history")


def distinct_clients_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Store one client sketch per region and day, then answer periods of 1, 7 and 30 days from the stored ones."""
    return distinct_clients(_written(daily_client_sketches(timelines.keyed(spark, root)), "daily_client_sketches"))


def application_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """The cast-failure quarantine, written apart from the typed layer and read back."""
    out = run_dir(spark, "application_cast_failures")
    return jobs.application_cast_failures_job(raw_applications(spark, root), f"{out}/cast_failures")


def calls_keyed_load(spark: SparkSession, root: str) -> DataFrame:
    """The keyed call load; returns the call table it wrote."""
    out = run_dir(spark, "calls_keyed_load")
    return jobs.calls_keyed_load(raw_calls(spark, root), f"{out}/calls", f"{out}/calls_rejected_lines")


def calls_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Load the call table, then copy it to a snapshot folder; returns the snapshot read back."""
    out = run_dir(spark, "calls_snapshot_export")
    table = jobs.calls_keyed_load(raw_calls(spark, root), f"{out}/calls", f"{out}/calls_rejected_lines")
    return jobs.calls_snapshot_export(table, f"{out}/snapshot")


def calls_dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the five dashboard tables from the keyed call table; returns the stacked charts."""
    out = run_dir(spark, "calls_dashboard_refresh")
    return jobs.calls_dashboard_refresh(keyed_calls(raw_calls(spark, root)), f"{out}/dashboard")


def calls_dashboard_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Count the dashboard once, then bring it up to date by the calls that re-delivered files change."""
    out = run_dir(spark, "calls_dashboard_incremental")
    table = calls_keyed_load(spark, root)
    reloads = call_reloads(spark, root)
    dashboard.start_dashboard(table, reloads, f"{out}/loaded")
    return dashboard.apply_files(table, reloads, f"{out}/loaded", f"{out}/updated")


def calls_reload_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the re-delivered files into the keyed call table; returns the merged table written."""
    out = run_dir(spark, "calls_reload_upsert")
    return jobs.calls_reload_upsert(keyed_calls(raw_calls(spark, root)), call_reloads(spark, root), f"{out}/merged")


def messages_flatten_job(spark: SparkSession, root: str) -> DataFrame:
    """The consumer job over the whole topic; returns the flat layer it wrote."""
    out = run_dir(spark, "messages_flatten_job")
    return jobs.messages_flatten_job(topic_records(spark, root), out)


def message_analytics(spark: SparkSession, root: str) -> DataFrame:
    """The consumer job, then the analytics job on the flat layer it wrote; returns the mart."""
    out = run_dir(spark, "message_analytics")
    jobs.messages_flatten_job(topic_records(spark, root), out)
    return jobs.message_analytics_job(f"{out}/kafka_flat", out)["kafka_analytics"]


def message_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The same two jobs; returns the quality report of the flat layer."""
    out = run_dir(spark, "message_quality_report")
    jobs.messages_flatten_job(topic_records(spark, root), out)
    return jobs.message_analytics_job(f"{out}/kafka_flat", out)["kafka_quality_report"]


def message_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The consumer job; returns the records it quarantined, whose raw values stay in the written table."""
    out = run_dir(spark, "message_parse_quarantine")
    jobs.messages_flatten_job(topic_records(spark, root), out)
    return read_parquet(spark, f"{out}/kafka_quarantine").drop("json_value")


def messages_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode every application line as a message and append it to a topic landing folder."""
    out = run_dir(spark, "messages_publish_job")
    typed = type_applications(raw_applications(spark, root))
    return jobs.publish_messages(typed, lambda records: append_topic_files(records, f"{out}/topic"))


def messages_offset_range_read(spark: SparkSession, root: str) -> DataFrame:
    """First incremental read of the topic (no stored offsets yet): every record, offsets stored after."""
    out = run_dir(spark, "messages_offset_range_read")
    return jobs.messages_offset_range_read(topic_records(spark, root), f"{out}/offsets", f"{out}/records")
