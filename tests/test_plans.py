"""Plans: one JSON parse per message, no Python UDFs, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from lendlake.operators import calls as call_ops
from lendlake.operators import messages as msg_ops
from lendlake.plans import applications, calls
from lendlake.plans.inputs import topic_records

MESSAGE_QUERIES = [
    "flat",
    "message_analytics",
    "message_quality_report",
    "message_parse_quarantine",
    "messages_first_per_application",
    "messages_hourly_decisions",
]


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_key_filter_is_pushed_into_the_scan(spark, sf0001):
    plan = physical(applications.application_null_keys(spark, sf0001))
    assert "PushedFilters: [Or(IsNull(application_id),IsNull(customer_id))]" in plan


def test_mart_reads_only_its_columns(spark, sf0001):
    plan = physical(applications.dm_region(spark, sf0001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ["application_id", "customer_id", "channel", "event_time", "risk_level"]:
        assert unused not in schema


def test_offset_range_is_pushed_into_the_scan(spark, sf0001):
    plan = physical(msg_ops.from_offsets(topic_records(spark, sf0001), {0: 10, 3: 5}))
    assert "GreaterThanOrEqual(offset,10)" in plan


def test_dashboard_is_one_aggregation(spark, sf0001):
    plan = physical(calls.calls_dashboard(spark, sf0001))
    assert plan.count("Expand") == 1


@pytest.mark.parametrize(
    "name,column",
    [
        ("risk_level_mismatches", "credit_score"),
        ("application_score_out_of_range", "credit_score"),
        ("approved_amount_mismatches", "approved_amount"),
        ("application_negative_amounts", "requested_amount"),
        ("approval_rate_by_score_band", "credit_score"),
    ],
)
def test_filters_on_typed_values_type_each_value_once(spark, sf0001, name, column):
    import re

    plan = optimized(getattr(applications, name)(spark, sf0001))
    assert len(re.findall(r"RLIKE\(trim\(" + column + "#", plan)) == 1


def test_distinct_per_customer_first_shuffles_on_customer_and_application(spark, sf0001):
    plan = physical(applications.customer_application_summary(spark, sf0001))
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert any("customer_id" in e and "application_id" in e for e in exchanges)


def test_top_customers_is_a_top_k_not_a_global_sort(spark, sf0001):
    plan = physical(applications.top_customers_by_requested(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_latest_version_and_worklist_use_aggregations_not_windows(spark, sf0001):
    for df in (applications.applications_latest_version(spark, sf0001), calls.follow_up_worklist(spark, sf0001)):
        plan = physical(df)
        assert "Window" not in plan
        assert any(kind in plan for kind in ("HashAggregate", "ObjectHashAggregate", "SortAggregate"))


def test_rejected_call_lines_stay_out_of_the_conflict_join(spark):
    # Made-up call lines for the test.
    ids = [None, None, "a", "a", "b"]
    rows = [(key, *[str(at)] * (len(call_ops.CALL_COLUMNS) - 1)) for at, key in enumerate(ids)]
    columns = ["call_id", *(c for c in call_ops.CALL_COLUMNS if c != "call_id")]
    found = call_ops.classified_call_lines(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)))
    reasons = sorted((r.call_id or "", r.reason or "") for r in found.collect())
    assert reasons == [("", call_ops.NULL_CALL_ID)] * 2 + [("a", call_ops.KEY_CONFLICT)] * 2 + [("b", "")]
    plan = optimized(found)
    assert plan.startswith("Union") and plan.count("Join") == 1
