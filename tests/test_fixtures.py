"""Hand-made rows with odd values: typing rules, and small files with hand-computed marts and reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lendlake.functions import parsing as P
from lendlake.operators import applications as apps
from lendlake.operators import calls as calls_ops
from lendlake.operators import messages as msg_ops
from lendlake.operators import quality
from lendlake.schemas import APPLICATION_COLUMNS, CALL_COLUMNS
from lendlake.sources.tables import read_raw_csv


def values(spark, expr_fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(expr_fn(F.col("t"))).collect()]


def test_decimal_and_whole_number_typing(spark):
    texts = [" 12.5 ", "1,250", "1e999", "+5", ".5", "5.", "abc", "", None, "712.0", "-0", "1e2", "0x10", "NaN", "Infinity"]
    assert values(spark, P.parse_decimal, texts) == [
        12.5, None, None, 5.0, 0.5, 5.0, None, None, None, 712.0, -0.0, 100.0, None, None, None,
    ]
    texts = ["712.0", "2147483647.9", "-2147483648.9", "2147483648", "-2147483649", "12abc", " 24 ", "1e2", "-7.9"]
    assert values(spark, P.parse_truncated_int, texts) == [712, 2147483647, -2147483648, None, None, None, 24, 100, -7]


def test_flag_timestamp_and_duration_typing(spark):
    assert values(spark, P.parse_flag, [" YES ", "t", "0", "FALSE", "maybe", None, "", "1"]) == [
        True, True, False, False, None, None, None, True,
    ]
    got = values(spark, P.parse_plain_timestamp,
                 ["2026-05-01 10:00:00", "2026-05-32 10:00:00", "2026-05-01T10:00:00", " 2026-05-01 10:00:00",
                  "2026-5-01 10:00:00", "2026-05-01 24:00:00", None])
    assert got == [dt.datetime(2026, 5, 1, 10, 0), None, None, None, None, None, None]
    got = values(spark, P.parse_iso_z_timestamp, ["2026-05-01T08:00:00Z", "2026-05-01 08:00:00", "2026-02-30T08:00:00Z"])
    assert got == [dt.datetime(2026, 5, 1, 8, 0), None, None]
    got = values(spark, P.parse_uint32, ["4294967295", "4294967296", "-1", "12.5", "0", "000000000000042", "abc", ""])
    assert got == [4294967295, None, None, None, 0, 42, None, None]


# Made-up application lines for the test: repeated and missing ids, a missing
# customer, bad time, amount and status texts, out-of-range scores.
APPLICATIONS_CSV = """application_id,event_time,customer_id,region_code,product_type,requested_amount,term_months,credit_score,risk_level,decision_status,approved_amount,channel,employee_review_flag,processing_time_sec
a1,2026-05-01 00:00:00,c1,DE-HE,cash_loan,1000,12,720,low,approved,1000,web,true,10
a2,2026-05-02 12:30:00,c2,DE-HE,cash_loan,2000,24,719,medium,manual_review,0,web,false,20
a2,2026-05-03 08:00:00,,DE-HE,mortgage,-500,60,300,high,rejected,0,branch,false,31
,2026-05-04 09:00:00,c4,NL-NH,mortgage,4000,36,850,low,approved,-1,mobile,true,40
,not-a-time,c5,NL-NH,car_loan,abc,6,851,low,Approved,0,mobile,true,
a6,2026-05-29 22:26:40,c6,,car_loan,3000,48,299,high,,0,partner,false,60
a7,2026-05-05 10:00:00,c7,,car_loan,500,12,,high,rejected,0,partner,false,1
"""


@pytest.fixture
def small_applications(spark, scratch_dir):
    path = os.path.join(scratch_dir, "applications.csv")
    with open(path, "w") as fh:
        fh.write(APPLICATIONS_CSV)
    return read_raw_csv(spark, path, APPLICATION_COLUMNS)


def test_small_applications_mart_and_report(small_applications):
    typed = apps.type_applications(small_applications)
    assert typed.count() == 7
    mart = {r.region_code: tuple(r)[1:] for r in apps.dm_region(typed).collect()}
    assert mart["DE-HE"] == (3, 2500.0, 1000.0, 579.67, 20.33, 33.33, 33.33)
    assert mart["NL-NH"] == (2, 4000.0, -1.0, 850.5, 40.0, 50.0, 0.0)
    assert mart[None] == (2, 3500.0, 0.0, 299.0, 30.5, 0.0, 0.0)
    report = [tuple(r) for r in quality.applications_quality_report(typed).collect()]
    assert report == [
        ("input_rows", "7"), ("null_application_id", "2"), ("null_customer_id", "1"),
        ("negative_requested_amount", "1"), ("negative_approved_amount", "1"), ("invalid_credit_score", "2"),
        ("duplicate_application_id", "2"), ("min_event_time", "2026-05-01 00:00:00"),
        ("max_event_time", "2026-05-29 22:26:40"),
    ]
    failures = {(r.column_name, r.raw_value) for r in quality.cast_failures(
        quality.with_raw_checked_columns(small_applications, apps.typed_application_columns())).collect()}
    assert failures == {("requested_amount", "abc"), ("event_time", "not-a-time")}


# Made-up topic values for the test; the last one is truncated on purpose.
MESSAGES = [
    '{"application_id":"m1","customer":{"customer_id":"c1","region":"DE-HE"},"loan":{"amount":1000,"term_months":12},'
    '"scoring":{"score":700,"risk_level":"low"},"documents":[{"type":"passport","status":"verified"}],'
    '"decision_status":"approved","submitted_at":"2026-05-01T10:00:00Z"}',
    '{"application_id":"m2","customer":{"customer_id":"c1","region":"DE-HE"},"loan":{"amount":2000,"term_months":24},'
    '"scoring":{"score":650,"risk_level":"low"},"documents":[{"type":"passport","status":"pending"},'
    '{"type":"payslip","status":"rejected"}],"decision_status":"approved","submitted_at":"2026-05-02T10:00:00Z"}',
    '{"application_id":"m3","customer":{"customer_id":"c3","region":"ES-MD"},"documents":[]}',
    '{"application_id":"m4","customer":{"customer_id":"c4","region":"ES-MD"}}',
    '{"application_id":"m5","loan":{"amount":500,"term_months":6},"scoring":{"score":400,"risk_level":"high"},'
    '"documents":[null],"decision_status":"rejected","extra":1}',
    '{"application_id":"m6","loan":{"amount":"700","term_months":6.0},"scoring":{"score":1.5e2},"documents":[{}]}',
    "{oops",
]


def test_small_topic_flatten_mart_and_quarantine(spark):
    records = spark.createDataFrame(
        [(m.encode(), 0, i) for i, m in enumerate(MESSAGES)], "value binary, partition int, offset bigint"
    )
    flat = msg_ops.flat_layer(records)
    rows = sorted((r.application_id, r.document_type or "") for r in flat.collect())
    assert rows == [("m1", "passport"), ("m2", "passport"), ("m2", "payslip"), ("m5", ""), ("m6", "")]
    m6 = flat.where("application_id = 'm6'").collect()[0]
    assert (m6.amount, m6.term_months, m6.score) == (None, None, None)
    mart = {(r.region_code, r.risk_level, r.decision_status): tuple(r)[3:] for r in msg_ops.message_analytics(
        flat.where("application_id <> 'm6'")).collect()}
    assert mart[("DE-HE", "low", "approved")] == (3, 1666.67, 5000, 666.67, 20.0)
    assert mart[(None, "high", "rejected")] == (1, 500.0, 500, 400.0, 6.0)
    quarantine = {r.application_id: r.reason for r in msg_ops.parse_quarantine(msg_ops.parse_messages(records)).collect()}
    assert quarantine == {"m3": "empty_documents", "m4": "no_documents", None: "not_json"}


# Made-up call lines for the test: a NULL duration and the largest unsigned 32-bit one.
CALLS_CSV = """call_id,call_time,client_id,region_code,campaign_type,call_status,client_response,duration_sec,follow_up_required
k1,2026-05-01T08:00:00Z,u1,DE-HE,deposit,answered,interested,5,true
k2,2026-05-01T09:00:00Z,u2,DE-HE,deposit,missed,no_response,900,false
k3,2026-05-02T09:00:00Z,u1,DE-HE,deposit,answered,no_response,,false
k4,2026-05-03T09:00:00Z,u3,ES-MD,mortgage,busy,no_response,4294967295,true
k4,2026-05-03T09:00:00Z,u3,ES-MD,mortgage,busy,no_response,4294967295,true
k5,2026-05-03T09:00:00Z,u3,ES-MD,mortgage,busy,no_response,-4,true
k6,2026-05-03T10:00:00Z,u3,ES-MD,mortgage,busy,no_response,4,true
k6,2026-05-03T11:00:00Z,u3,ES-MD,mortgage,busy,no_response,4,true
"""


def test_small_call_load_and_duration_chart(spark, scratch_dir):
    path = os.path.join(scratch_dir, "calls.csv")
    with open(path, "w") as fh:
        fh.write(CALLS_CSV)
    raw = read_raw_csv(spark, path, CALL_COLUMNS)
    keyed = calls_ops.keyed_calls(raw)
    assert sorted(r.call_id for r in keyed.collect()) == ["k1", "k2", "k3", "k4"]
    chart = {(r.region_code, r.campaign_type): (r.avg_duration_sec, r.calls_count)
             for r in calls_ops.call_duration_by_region_campaign(keyed).collect()}
    assert chart == {("DE-HE", "deposit"): (452.5, 3), ("ES-MD", "mortgage"): (4294967295.0, 1)}
    rejected = sorted((r.reason, r.call_id, r.lines_count) for r in calls_ops.rejected_call_lines(raw).collect())
    assert rejected == [("invalid_duration", "k5", 1), ("key_conflict", "k6", 1), ("key_conflict", "k6", 1)]


def test_exact_median_across_value_buckets(spark):
    import random
    import statistics

    rng = random.Random(7)
    rows = []
    for channel, n in [("web", 1001), ("branch", 1000), (None, 7), ("solo", 1)]:
        for _ in range(n):
            rows.append((channel, rng.choice([-200_000, -70_000, -5, 0, 3, 65_535, 65_536, 70_000, 300_000])
                         + rng.randint(-3, 3)))
    df = spark.createDataFrame(rows, "channel string, processing_time_sec int")
    got = {r.channel: (r.values_count, r.median_sec) for r in apps.median_processing_time_by_channel(df).collect()}
    for channel in ["web", "branch", None, "solo"]:
        vals = [v for c, v in rows if c == channel]
        assert got[channel] == (len(vals), float(statistics.median(vals)))
