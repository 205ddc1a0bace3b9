"""Application queries against their DuckDB reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from lendlake.plans import applications as apps
from lendlake.plans import applications_sql as sql
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "dm_region": (apps.dm_region, sql.DM_REGION_SQL),
    "dm_product_risk": (apps.dm_product_risk, sql.DM_PRODUCT_RISK_SQL),
    "dm_decision_channel": (apps.dm_decision_channel, sql.DM_DECISION_CHANNEL_SQL),
    "applications_quality_report": (apps.applications_quality_report, sql.APPLICATIONS_QUALITY_REPORT_SQL),
    "risk_level_mismatches": (apps.risk_level_mismatches, sql.RISK_LEVEL_MISMATCHES_SQL),
    "approved_amount_mismatches": (apps.approved_amount_mismatches, sql.APPROVED_AMOUNT_MISMATCHES_SQL),
    "duplicate_application_ids": (apps.duplicate_application_ids, sql.DUPLICATE_APPLICATION_IDS_SQL),
    "applications_column_profile": (apps.applications_column_profile, sql.APPLICATIONS_COLUMN_PROFILE_SQL),
    "applications_daily_trend": (apps.applications_daily_trend, sql.APPLICATIONS_DAILY_TREND_SQL),
    "customer_application_summary": (apps.customer_application_summary, sql.CUSTOMER_APPLICATION_SUMMARY_SQL),
    "top_customers_by_requested": (apps.top_customers_by_requested, sql.TOP_CUSTOMERS_BY_REQUESTED_SQL),
    "region_product_rollup": (apps.region_product_rollup, sql.REGION_PRODUCT_ROLLUP_SQL),
    "application_null_keys": (apps.application_null_keys, sql.APPLICATION_NULL_KEYS_SQL),
    "application_negative_amounts": (apps.application_negative_amounts, sql.APPLICATION_NEGATIVE_AMOUNTS_SQL),
    "application_score_out_of_range": (apps.application_score_out_of_range, sql.APPLICATION_SCORE_OUT_OF_RANGE_SQL),
    "application_cast_failures": (apps.application_cast_failures, sql.APPLICATION_CAST_FAILURES_SQL),
    "applications_quality_by_day": (apps.applications_quality_by_day, sql.APPLICATIONS_QUALITY_BY_DAY_SQL),
    "applications_risk_decision_matrix": (
        apps.applications_risk_decision_matrix,
        sql.APPLICATIONS_RISK_DECISION_MATRIX_SQL,
    ),
    "approval_rate_by_score_band": (apps.approval_rate_by_score_band, sql.APPROVAL_RATE_BY_SCORE_BAND_SQL),
    "region_cumulative_requested": (apps.region_cumulative_requested, sql.REGION_CUMULATIVE_REQUESTED_SQL),
    "processing_time_median_by_channel": (
        apps.processing_time_median_by_channel,
        sql.PROCESSING_TIME_MEDIAN_BY_CHANNEL_SQL,
    ),
    "applications_schema_inference": (apps.applications_schema_inference, sql.APPLICATIONS_SCHEMA_INFERENCE_SQL),
    "repeat_applicants_30d": (apps.repeat_applicants_30d, sql.REPEAT_APPLICANTS_30D_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    query, reference = CASES[name]
    root = os.path.join(data_dir(), folder)
    assert_same(query(spark, root), root, reference)
