"""Jobs that keep state between runs: any order of files, batches and restarts gives the rows of one full run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lendlake.operators.applicants import resubmitted_applications
from lendlake.operators.calls import keyed_calls
from lendlake.plans import calls_sql, dashboard
from lendlake.plans import timelines_sql as sql
from lendlake.plans.inputs import call_reloads, raw_applications, raw_calls, topic_records
from lendlake.schemas import APPLICATION_TEXT_SCHEMA, CALL_TEXT_SCHEMA
from lendlake.sources.kafka import read_topic_files_stream
from lendlake.streaming import follow_ups
from lendlake.streaming.runs import call_lines_stream, text_lines_stream
from tests.compare import assert_same


def land_shuffled(df, folder: str, parts: range, of: int = 3) -> None:
    """Writes the given of ``of`` random parts of ``df``, a file each."""
    number = F.pmod(F.xxhash64(*df.columns), F.lit(of))
    for part in parts:
        df.where(number == part).coalesce(1).write.mode("append").parquet(folder)


def test_dashboard_takes_files_late_and_twice(spark, sf0001, scratch_dir):
    table, reloads = keyed_calls(raw_calls(spark, sf0001)), call_reloads(spark, sf0001)
    files = [row[0] for row in reloads.select("file_name").distinct().orderBy(F.desc("file_name")).collect()]
    half = len(files) // 2
    state = f"{scratch_dir}/0"
    dashboard.start_dashboard(table, reloads, state)
    for number, names in enumerate([files[:half], files[half:], files[:1]], 1):
        charts = dashboard.apply_files(table, reloads.where(F.col("file_name").isin(names)), state, f"{scratch_dir}/{number}")
        state = f"{scratch_dir}/{number}"
    assert assert_same(charts, sf0001, calls_sql.CALLS_DASHBOARD_INCREMENTAL_SQL)
    assert spark.read.parquet(f"{state}/applied_files").count() == len(files)


def test_dashboard_group_that_loses_its_calls(spark, scratch_dir):
    columns = "call_id string, call_time string, client_id string, region_code string, campaign_type string, call_status string, client_response string, "
    table = spark.createDataFrame([("c1", None, None, "A", "x", "missed", None, 30, None)], columns + "duration_sec bigint, follow_up_required string")
    again = ("c1", None, None, "B", "x", "answered", None, None, None, "f1", dt.datetime(2026, 5, 2))
    reloads = spark.createDataFrame([again, again], columns + "duration_sec string, follow_up_required string, file_name string, loaded_at timestamp")
    dashboard.start_dashboard(table, reloads, f"{scratch_dir}/0")
    assert dashboard.apply_files(table, reloads.limit(0), f"{scratch_dir}/0", f"{scratch_dir}/1").where("dim1 = 'A'").count() == 2
    # A call needs a valid duration to be merged, so the line without one changes nothing.
    valid = reloads.withColumn("duration_sec", F.lit("5"))
    charts = dashboard.apply_files(table, valid, f"{scratch_dir}/1", f"{scratch_dir}/2").collect()
    assert {row.dim1 for row in charts} == {None, "B", "answered", "x"}
    assert [row.avg_duration_sec for row in charts if row.avg_duration_sec is not None] == [5.0]


def test_overdue_reviews_over_batches_and_a_restart(spark, sf0001, scratch_dir):
    records, topic, out = topic_records(spark, sf0001), f"{scratch_dir}/topic", f"{scratch_dir}/reviews"
    for parts in (range(2), range(2, 3)):
        land_shuffled(records, topic, parts)
        stream = read_topic_files_stream(spark, topic, max_files_per_trigger=1)
        follow_ups.start_review_tracking(stream, out, f"{scratch_dir}/checkpoint").awaitTermination()
    assert assert_same(follow_ups.overdue_reviews(spark, out), sf0001, sql.MANUAL_REVIEW_OVERDUE_SQL)


def test_late_decision_withdraws_an_alert(spark, scratch_dir):
    """Made-up records: the decision of application a is read after the alert was raised."""
    topic, out = f"{scratch_dir}/topic", f"{scratch_dir}/reviews"

    def read(*records: tuple[str, str, int]) -> set[str]:
        rows = [
            (None, f'{{"application_id":"{key}","decision_status":"{decision}"}}'.encode(), "t", 0, hour, dt.datetime(2026, 5, 1) + dt.timedelta(hours=hour), 1)
            for key, decision, hour in records
        ]
        spark.createDataFrame(rows, topic_schema).coalesce(1).write.mode("append").parquet(topic)
        follow_ups.start_review_tracking(read_topic_files_stream(spark, topic), out, f"{scratch_dir}/checkpoint").awaitTermination()
        return {row.application_id for row in follow_ups.overdue_reviews(spark, out).collect()}

    topic_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    assert read(("a", "manual_review", 0), ("b", " Manual_Review ", 1), ("a", "manual_review", 40)) == set()
    assert read(("c", "approved", 50)) == {"a", "b"}
    assert read(("a", "approved", 48), ("b", "rejected", 50)) == {"b"}


def test_calls_with_applications_over_batches_and_a_restart(spark, sf0001, scratch_dir):
    calls, applications, out = f"{scratch_dir}/calls", f"{scratch_dir}/applications", f"{scratch_dir}/contacts"
    for parts in (range(2), range(2, 3)):
        land_shuffled(raw_calls(spark, sf0001), calls, parts)
        land_shuffled(raw_applications(spark, sf0001), applications, parts)
        streams = call_lines_stream(spark, calls, 1), text_lines_stream(spark, applications, APPLICATION_TEXT_SCHEMA, 1)
        follow_ups.start_contact_tracking(*streams, out, f"{scratch_dir}/checkpoint").awaitTermination()
    assert assert_same(follow_ups.calls_with_applications(spark, out), sf0001, sql.CALLS_THEN_APPLICATIONS_SQL)


def test_lines_past_the_allowed_lateness_are_dropped(spark, scratch_dir):
    calls, applications, out = f"{scratch_dir}/calls", f"{scratch_dir}/applications", f"{scratch_dir}/contacts"

    def land(folder: str, schema, **values: str) -> None:
        spark.createDataFrame([tuple(values.get(name) for name in schema.names)], schema).write.mode("append").parquet(folder)

    def run() -> int:
        streams = call_lines_stream(spark, calls), text_lines_stream(spark, applications, APPLICATION_TEXT_SCHEMA)
        follow_ups.start_contact_tracking(*streams, out, f"{scratch_dir}/checkpoint", lateness="1 day").awaitTermination()
        return follow_ups.calls_with_applications(spark, out).count()

    call = {"client_id": "client_1", "call_status": "answered"}
    land(calls, CALL_TEXT_SCHEMA, call_id="c1", call_time="2026-05-01T00:00:00Z", **call)
    land(applications, APPLICATION_TEXT_SCHEMA, application_id="a1", customer_id="cust_1", event_time="2026-05-10 00:00:00")
    assert run() == 1
    land(calls, CALL_TEXT_SCHEMA, call_id="c2", call_time="2026-05-02T00:00:00Z", **call)
    land(calls, CALL_TEXT_SCHEMA, call_id="c3", call_time="2026-05-09T12:00:00Z", **call)
    assert run() == 2


def test_applications_sent_again_are_linked(spark):
    """Made-up applications: a1 comes again as a2 from another customer, one field changed; one broker sends most lines."""
    start = dt.datetime(2026, 5, 1)

    def line(at: int, name: str, customer: str, *fields) -> tuple:
        return (name, customer, start + dt.timedelta(hours=at), *fields)

    lines = [line(n % 300, f"b{n}", "broker", float(600 + n * 7), 12, 300 + n % 500, "car_loan", "DE-NW", "partner") for n in range(2000)]
    lines += [line(5, "a1", "p", 777.0, 24, 650, "cash_loan", "PL-MA", "web"), line(50, "a2", "q", 777.0, 24, 650, "cash_loan", "PL-MA", "mobile")]
    lines += [line(60, "a3", "q", 777.0, 24, 650, "cash_loan", "PL-MA", "web"), line(2000, "a4", "r", 777.0, 24, 650, "cash_loan", "PL-MA", "web")]
    schema = (
        "application_id string, customer_id string, event_ts timestamp, requested_amount double, term_months int,"
        " credit_score int, product_type string, region_code string, channel string"
    )
    found = resubmitted_applications(spark.createDataFrame(lines, schema), least_weight=15).collect()
    assert {(row.application_id, row.earlier_application_id) for row in found} == {("a2", "a1"), ("a3", "a1")}
