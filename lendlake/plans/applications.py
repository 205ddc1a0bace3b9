"""Application queries over a data root: each reads ``loan_applications`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import applications as ops
from lendlake.operators import applicants, quality
from lendlake.operators.sampling import stratified_sample
from lendlake.plans.inputs import APPLICATIONS, raw_applications, raw_with_position


def typed(spark: SparkSession, root: str) -> DataFrame:
    """The typed, flagged applications layer of the batch job."""
    return ops.type_applications(raw_applications(spark, root))


def _typed_once(spark: SparkSession, root: str, columns: list[str], extra: dict | None = None) -> DataFrame:
    """The named typed columns, each value typed once, for queries that filter on typed values."""
    return ops.type_applications_once(raw_applications(spark, root), columns, extra)


def dm_region(spark: SparkSession, root: str) -> DataFrame:
    """Regional mart: volume, amounts, average score and processing time, approval and manual-review rates."""
    return ops.dm_region(typed(spark, root))


def dm_product_risk(spark: SparkSession, root: str) -> DataFrame:
    """Mart per product and stated risk level: volume, amounts, average score, approval and rejection rates."""
    return ops.dm_product_risk(typed(spark, root))


def dm_decision_channel(spark: SparkSession, root: str) -> DataFrame:
    """Mart per channel and decision: volume and average requested, approved amounts and processing time."""
    return ops.dm_decision_channel(typed(spark, root))


def applications_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Nine-metric quality report of the typed layer: rows, NULL keys, negative amounts, bad scores, duplicates, times."""
    return quality.applications_quality_report(typed(spark, root))


def risk_level_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose stated risk level differs from the band of their credit score."""
    return ops.risk_level_mismatches(_typed_once(spark, root, ["application_id", "credit_score", "risk_level"]))


def approved_amount_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose approved amount is not the requested amount (approved) or 0 (otherwise)."""
    columns = ["application_id", "decision_status", "requested_amount", "approved_amount"]
    return ops.approved_amount_mismatches(_typed_once(spark, root, columns))


def duplicate_application_ids(spark: SparkSession, root: str) -> DataFrame:
    """Application ids on two or more lines, with line and distinct-version counts."""
    return ops.duplicate_application_ids(raw_applications(spark, root))


def applications_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column: NULLs, blanks, distinct values and value lengths."""
    return quality.column_profile(raw_applications(spark, root))


def applications_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """One current row per application id: the version with the latest event time."""
    return ops.latest_versions(typed(spark, root))


def applications_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, approvals and requested amount per region, for trend charts."""
    columns = ["event_ts", "region_code", "is_approved", "requested_amount"]
    return ops.daily_trend(_typed_once(spark, root, columns))


def customer_application_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: lines, distinct applications, amounts, approvals, first and last application time."""
    return ops.customer_summary(typed(spark, root))


def top_customers_by_requested(spark: SparkSession, root: str) -> DataFrame:
    """The 100 customers with the largest requested total, ranked."""
    return ops.top_customers_by_requested(typed(spark, root))


def region_product_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts and requested totals per region and product, with region subtotals and a grand total."""
    return ops.region_product_rollup(typed(spark, root))


def applications_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """The type a header-CSV read with inference would give each raw column."""
    return quality.infer_schema(raw_applications(spark, root))


def _raw_and_typed(spark: SparkSession, root: str) -> DataFrame:
    return quality.with_raw_checked_columns(raw_applications(spark, root), ops.typed_application_columns())


def application_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Raw values present but not typeable, per line and column, to fix at the source."""
    return quality.cast_failures(_raw_and_typed(spark, root))


def applications_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily quality counters of the applications feed (NULL date for untimed lines)."""
    return quality.quality_by_day(_raw_and_typed(spark, root))


def application_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lines missing application_id or customer_id, one row per missing key."""
    return ops.null_keys(typed(spark, root))


def application_negative_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a negative requested or approved amount."""
    columns = ["application_id", "customer_id", "requested_amount", "approved_amount"]
    return ops.negative_amounts(_typed_once(spark, root, columns))


def application_score_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose typed credit score lies outside 300..850, with the raw text."""
    text = {"credit_score_text": F.col("credit_score")}
    return ops.score_out_of_range_rows(_typed_once(spark, root, ["application_id", "credit_score"], text))


def applications_risk_decision_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines counted per stated risk level and decision."""
    return ops.risk_decision_matrix(raw_applications(spark, root))


def approval_rate_by_score_band(spark: SparkSession, root: str) -> DataFrame:
    """Approval rate per 50-point credit-score band."""
    return ops.approval_rate_by_score_band(_typed_once(spark, root, ["credit_score", "is_approved"]))


def region_cumulative_requested(spark: SparkSession, root: str) -> DataFrame:
    """Daily requested amount per region and its running total."""
    return ops.region_cumulative_requested(_typed_once(spark, root, ["region_code", "event_ts", "requested_amount"]))


def processing_time_median_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Exact median processing time per channel."""
    return ops.median_processing_time_by_channel(_typed_once(spark, root, ["channel", "processing_time_sec"]))


def credit_score_quantiles_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Approximate credit-score quartiles per product."""
    return ops.credit_score_quantiles_by_product(_typed_once(spark, root, ["product_type", "credit_score"]))


def repeat_applicants_30d(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose customer applied before, at most 30 days earlier, with the gap."""
    return ops.repeat_applications(_typed_once(spark, root, ["customer_id", "application_id", "event_ts"]))


def applications_stratified_sample(spark: SparkSession, root: str, rates: dict | None = None,
                                   default_rate: float = 0.01, seed: int = 20260501) -> DataFrame:
    """Raw application lines sampled per region, reproducibly (rate 0.01 per region by default)."""
    lines, identity = raw_with_position(spark, root, APPLICATIONS)
    return stratified_sample(lines, "region_code", rates, default_rate, seed, identity)


def applicant_weekly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first applied in a week, how many applied again in each later week."""
    return applicants.weekly_cohorts(typed(spark, root))


def credit_score_population_shift(spark: SparkSession, root: str) -> DataFrame:
    """Weekly stability index of credit scores per product, against the product's first week."""
    return applicants.score_population_shift(_typed_once(spark, root, ["product_type", "credit_score", "event_ts"]))


def resubmitted_applications(spark: SparkSession, root: str) -> DataFrame:
    """Applications that were probably sent before under another customer id."""
    return applicants.resubmitted_applications(typed(spark, root))
