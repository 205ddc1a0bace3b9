"""Command-line entry point for the batch jobs, for ``spark-submit``.

    spark-submit -m lendlake.cli applications-etl s3a://bucket/raw/applications.csv s3a://bucket/processed/applications

or ``python -m lendlake.cli ...`` with a local Spark.  Every job replaces its
outputs, so a rerun after a failure is safe.  Kafka credentials are read
from the environment variable named by ``--sasl-password-env`` and are
never printed.
"""

from __future__ import annotations

import argparse
import os
import sys

from lendlake.plans import jobs
from lendlake.plans.inputs import with_load_time
from lendlake.schemas import APPLICATION_COLUMNS, CALL_COLUMNS
from lendlake.session import build_session
from lendlake.sources import kafka
from lendlake.sources.tables import read_parquet, read_table


def _auth(args) -> kafka.KafkaAuth | None:
    if not args.sasl_username:
        return None
    password = os.environ.get(args.sasl_password_env or "", "")
    return kafka.KafkaAuth(username=args.sasl_username, password=password, mechanism=args.sasl_mechanism)


def _topic_records(spark, args):
    if args.topic_files:
        return kafka.read_topic_files(spark, args.topic_files)
    return kafka.read_topic(spark, args.bootstrap_servers, args.topic, _auth(args))


def _add_topic_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--topic-files", help="folder of Parquet files holding Kafka record columns")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--topic")
    p.add_argument("--sasl-username")
    p.add_argument("--sasl-password-env", help="name of the environment variable holding the password")
    p.add_argument("--sasl-mechanism", default="SCRAM-SHA-512")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lendlake", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("applications-etl", help="raw applications -> typed layer, marts, quality report")
    s.add_argument("input")
    s.add_argument("output_root")

    s = sub.add_parser("calls-load", help="raw call lines -> keyed call table and rejected lines")
    s.add_argument("input")
    s.add_argument("table")
    s.add_argument("rejected")

    s = sub.add_parser("calls-snapshot", help="copy the call table to a snapshot folder, verified by row count")
    s.add_argument("table")
    s.add_argument("snapshot")

    s = sub.add_parser("calls-dashboard", help="the five dashboard tables from the call table")
    s.add_argument("table")
    s.add_argument("output_root")

    s = sub.add_parser("calls-reload", help="merge re-delivered call files into the call table")
    s.add_argument("table")
    s.add_argument("reloads", help="Parquet (or CSV) of re-delivered lines with file_name and loaded_at")
    s.add_argument("output_root")

    s = sub.add_parser("messages-flatten", help="topic -> flat message layer and quarantine")
    _add_topic_args(s)
    s.add_argument("output_root")

    s = sub.add_parser("messages-analytics", help="flat layer -> message mart and quality report")
    s.add_argument("flat")
    s.add_argument("output_root")

    s = sub.add_parser("calls-all", help="keyed load, snapshot and dashboard tables in one run")
    s.add_argument("input")
    s.add_argument("output_root")

    s = sub.add_parser("messages-all", help="flat layer, quarantine, message mart and quality report in one run")
    _add_topic_args(s)
    s.add_argument("output_root")

    s = sub.add_parser("messages-publish", help="typed applications -> JSON messages appended to the topic")
    s.add_argument("input")
    _add_topic_args(s)

    s = sub.add_parser("stream", help="run a streaming job until stopped (or once over what is available)")
    s.add_argument(
        "stream_job", choices=["call-status-counts", "messages-flatten", "messages-mart", "hourly-decisions", "dedup"]
    )
    s.add_argument("output", help="output table (flat table for messages-flatten)")
    s.add_argument("checkpoint", help="checkpoint folder on shared storage")
    s.add_argument("--call-drop", help="folder of call files (call-status-counts)")
    s.add_argument("--call-format", choices=["csv", "parquet"], default="csv")
    s.add_argument("--quarantine", help="quarantine table (messages-flatten)")
    s.add_argument("--every", help="processing-time trigger such as '1 minute'; default: once over what is available")
    _add_topic_args(s)
    return p


def _run_stream(spark, args) -> None:
    from lendlake.streaming import jobs as streams
    from lendlake.streaming.runs import call_lines_stream

    trigger = {"processingTime": args.every} if args.every else None
    if args.stream_job == "call-status-counts":
        query = streams.start_call_status_counts(
            call_lines_stream(spark, args.call_drop, file_format=args.call_format), args.output, args.checkpoint, trigger
        )
    else:
        if args.topic_files:
            records = kafka.read_topic_files_stream(spark, args.topic_files)
        else:
            records = kafka.read_topic_stream(spark, args.bootstrap_servers, args.topic, _auth(args))
        if args.stream_job == "messages-flatten":
            query = streams.start_flatten(records, args.output, args.quarantine, args.checkpoint, trigger)
        elif args.stream_job == "messages-mart":
            query = streams.start_message_mart(records, args.output, args.checkpoint, trigger)
        elif args.stream_job == "hourly-decisions":
            query = streams.start_hourly_decisions(records, args.output, args.checkpoint, trigger)
        else:
            query = streams.start_dedup(records, args.output, args.checkpoint, trigger)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(f"lendlake-{args.job}")
    if args.job == "applications-etl":
        jobs.applications_batch_etl(read_table(spark, args.input, APPLICATION_COLUMNS), args.output_root)
    elif args.job == "calls-load":
        jobs.calls_keyed_load(read_table(spark, args.input, CALL_COLUMNS), args.table, args.rejected)
    elif args.job == "calls-snapshot":
        jobs.calls_snapshot_export(read_parquet(spark, args.table), args.snapshot)
    elif args.job == "calls-dashboard":
        jobs.calls_dashboard_refresh(read_parquet(spark, args.table), args.output_root)
    elif args.job == "calls-reload":
        reloads = with_load_time(read_table(spark, args.reloads, CALL_COLUMNS + ["file_name", "loaded_at"]))
        jobs.calls_reload_upsert(read_parquet(spark, args.table), reloads, args.output_root)
    elif args.job == "messages-flatten":
        jobs.messages_flatten_job(_topic_records(spark, args), args.output_root)
    elif args.job == "messages-analytics":
        jobs.message_analytics_job(args.flat, args.output_root)
    elif args.job == "calls-all":
        jobs.calls_load_snapshot_dashboard(read_table(spark, args.input, CALL_COLUMNS), args.output_root)
    elif args.job == "messages-all":
        jobs.messages_consume(_topic_records(spark, args), args.output_root)
    elif args.job == "stream":
        _run_stream(spark, args)
    elif args.job == "messages-publish":
        from lendlake.operators.applications import type_applications

        typed = type_applications(read_table(spark, args.input, APPLICATION_COLUMNS))
        if args.topic_files:
            jobs.publish_messages(typed, lambda r: kafka.append_topic_files(r, args.topic_files))
        else:
            jobs.publish_messages(
                typed, lambda r: kafka.write_topic(r, args.bootstrap_servers, args.topic, _auth(args))
            )
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
