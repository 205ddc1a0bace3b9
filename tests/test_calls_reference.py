"""Call queries against their DuckDB reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from lendlake.plans import calls
from lendlake.plans import calls_sql as sql
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "calls_keyed_load": (calls.calls_keyed_load, sql.CALLS_KEYED_LOAD_SQL),
    "calls_rejected_lines": (calls.calls_rejected_lines, sql.CALLS_REJECTED_LINES_SQL),
    "calls_total": (calls.calls_total, sql.CALLS_TOTAL_SQL),
    "calls_by_region": (calls.calls_by_region, sql.CALLS_BY_REGION_SQL),
    "calls_by_status": (calls.calls_by_status, sql.CALLS_BY_STATUS_SQL),
    "calls_by_campaign_response": (calls.calls_by_campaign_response, sql.CALLS_BY_CAMPAIGN_RESPONSE_SQL),
    "call_duration_by_region_campaign": (
        calls.call_duration_by_region_campaign,
        sql.CALL_DURATION_BY_REGION_CAMPAIGN_SQL,
    ),
    "calls_dashboard": (calls.calls_dashboard, sql.CALLS_DASHBOARD_REFRESH_SQL),
    "calls_table_preview": (calls.calls_table_preview, sql.CALLS_TABLE_PREVIEW_SQL),
    "call_response_rule_violations": (calls.call_response_rule_violations, sql.CALL_RESPONSE_RULE_VIOLATIONS_SQL),
    "calls_unknown_values": (calls.calls_unknown_values, sql.CALLS_UNKNOWN_VALUES_SQL),
    "campaign_funnel": (calls.campaign_funnel, sql.CAMPAIGN_FUNNEL_SQL),
    "client_contact_summary": (calls.client_contact_summary, sql.CLIENT_CONTACT_SUMMARY_SQL),
    "calls_hourly_profile": (calls.calls_hourly_profile, sql.CALLS_HOURLY_PROFILE_SQL),
    "follow_up_worklist": (calls.follow_up_worklist, sql.FOLLOW_UP_WORKLIST_SQL),
    "calls_reload_upsert": (calls.calls_reload_upsert, sql.CALLS_RELOAD_UPSERT_SQL),
    "calls_reload_changes": (calls.calls_reload_changes, sql.CALLS_RELOAD_CHANGES_SQL),
    "calls_load_summary": (calls.calls_load_summary, sql.CALLS_LOAD_SUMMARY_SQL),
    "calls_reload_applied_files": (calls.calls_reload_applied_files, sql.CALLS_RELOAD_APPLIED_FILES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    query, reference = CASES[name]
    root = os.path.join(data_dir(), folder)
    assert_same(query(spark, root), root, reference)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_accounts_for_every_line(spark, folder):
    """The keyed table and the rejected lines together account for every input line."""
    root = os.path.join(data_dir(), folder)
    raw_lines = spark.read.parquet(os.path.join(root, "call_records.parquet")).count()
    keyed = calls.calls_keyed_load(spark, root)
    rejected = calls.calls_rejected_lines(spark, root)
    from lendlake.operators.calls import distinct_call_lines
    from lendlake.plans.inputs import raw_calls

    accepted_lines = (
        distinct_call_lines(raw_calls(spark, root))
        .where("reason IS NULL")
        .join(keyed.select("call_id"), "call_id", "left_semi")
        .groupBy()
        .sum("lines_count")
        .collect()[0][0]
        or 0
    )
    rejected_lines = rejected.groupBy().sum("lines_count").collect()[0][0] or 0
    assert accepted_lines + rejected_lines == raw_lines
    assert keyed.select("call_id").distinct().count() == keyed.count()
