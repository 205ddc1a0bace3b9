"""Runs of the streaming jobs over a data root: read the input as a stream until all of it is processed.

Each run uses a new folder under the session's shared folder for its
checkpoint and outputs, and returns the output table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.plans.inputs import APPLICATIONS, CALLS, MESSAGES
from lendlake.schemas import APPLICATION_TEXT_SCHEMA, CALL_TEXT_SCHEMA
from lendlake.session import pin_utc, run_dir
from lendlake.sources.kafka import read_topic_files_stream, topic_files_path
from lendlake.sources.tables import NEVER_TEXT
from lendlake.streaming import follow_ups, jobs


def call_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      file_format: str | None = None) -> DataFrame:
    """Raw call lines as a stream of files, as :func:`text_lines_stream` reads them."""
    return text_lines_stream(spark, path, CALL_TEXT_SCHEMA, max_files_per_trigger, file_format)


def text_lines_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None,
                      file_format: str | None = None) -> DataFrame:
    """Raw lines as a stream of files: header CSV files (a drop folder) or Parquet files of text columns.

    ``file_format`` is ``csv`` or ``parquet``; by default a path ending in
    ``.csv`` is CSV and anything else Parquet.  CSV is read under the
    all-text schema with empty fields as NULL and quoted empty fields as
    empty text, as the batch load reads it.
    """
    pin_utc(spark)
    fmt = file_format or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", True).option("nullValue", NEVER_TEXT).csv(path)
    return reader.parquet(topic_files_path(path))


def _root(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def calls_stream_status_counts(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "calls_stream_status_counts")
    query = jobs.start_call_status_counts(
        call_lines_stream(spark, _root(root, CALLS)), f"{out}/table", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def messages_stream_flatten(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    out = run_dir(spark, "messages_stream_flatten")
    query = jobs.start_flatten(
        read_topic_files_stream(spark, _root(root, MESSAGES)), f"{out}/flat", f"{out}/quarantine", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return jobs.read_appended(spark, f"{out}/flat")


def messages_stream_mart(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    out = run_dir(spark, "messages_stream_mart")
    records = read_topic_files_stream(spark, _root(root, MESSAGES))
    query = jobs.start_message_mart(records, f"{out}/mart", f"{out}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/mart")


def messages_hourly_decisions_stream(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    out = run_dir(spark, "messages_hourly_decisions_stream")
    query = jobs.start_hourly_decisions(
        read_topic_files_stream(spark, _root(root, MESSAGES)), f"{out}/table", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def messages_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    out = run_dir(spark, "messages_stream_dedup")
    query = jobs.start_dedup(read_topic_files_stream(spark, _root(root, MESSAGES)), f"{out}/firsts", f"{out}/checkpoint")
    query.awaitTermination()
    return jobs.read_firsts(spark, f"{out}/firsts")


def manual_review_overdue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Manual reviews without a decision within 48 hours, over the topic read as a stream."""
    pin_utc(spark)
    out = run_dir(spark, "manual_review_overdue_stream")
    records = read_topic_files_stream(spark, _root(root, MESSAGES))
    follow_ups.start_review_tracking(records, f"{out}/reviews", f"{out}/checkpoint").awaitTermination()
    return follow_ups.overdue_reviews(spark, f"{out}/reviews")


def calls_then_applications_stream(spark: SparkSession, root: str) -> DataFrame:
    """Answered calls followed by an application of the same person within 14 days, over both feeds read as streams."""
    out = run_dir(spark, "calls_then_applications_stream")
    calls = call_lines_stream(spark, _root(root, CALLS))
    applications = text_lines_stream(spark, _root(root, APPLICATIONS), APPLICATION_TEXT_SCHEMA)
    follow_ups.start_contact_tracking(calls, applications, f"{out}/contacts", f"{out}/checkpoint").awaitTermination()
    return follow_ups.calls_with_applications(spark, f"{out}/contacts")
