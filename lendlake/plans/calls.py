"""Call queries over a data root: each reads ``call_records`` (and ``call_reloads``) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import calls as ops
from lendlake.plans.inputs import call_reloads, raw_calls


def keyed(spark: SparkSession, root: str) -> DataFrame:
    """The keyed call table the load job writes."""
    return ops.keyed_calls(raw_calls(spark, root))


def calls_keyed_load(spark: SparkSession, root: str) -> DataFrame:
    """The keyed call table, one row per accepted call_id."""
    return keyed(spark, root)


def calls_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct call lines the keyed load rejects, with the reason and line count."""
    return ops.rejected_call_lines(raw_calls(spark, root))


def calls_total(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard figure: calls in the keyed table."""
    return ops.calls_total(keyed(spark, root))


def calls_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard chart: calls per region."""
    return ops.calls_by_region(keyed(spark, root))


def calls_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard chart: calls per status."""
    return ops.calls_by_status(keyed(spark, root))


def calls_by_campaign_response(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard chart: calls per campaign and client response."""
    return ops.calls_by_campaign_response(keyed(spark, root))


def call_duration_by_region_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard chart: mean duration and calls per region and campaign."""
    return ops.call_duration_by_region_campaign(keyed(spark, root))


def calls_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The five dashboard charts stacked, as the dashboard job computes them."""
    return ops.dashboard_tables(keyed(spark, root))


def calls_table_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``call_id`` (a top-``n``, not a global sort)."""
    return keyed(spark, root).orderBy("call_id").limit(n)


def call_response_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Calls carrying a client response although not answered."""
    return ops.response_rule_violations(keyed(spark, root))


def calls_unknown_values(spark: SparkSession, root: str) -> DataFrame:
    """Values of the coded call columns outside their vocabularies, with line counts."""
    return ops.unknown_values(raw_calls(spark, root))


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: calls, answers, interest and callbacks, with answer and interest rates."""
    return ops.campaign_funnel(keyed(spark, root))


def client_contact_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per client: calls, answers, follow-ups, total duration, first and last call."""
    return ops.client_contact_summary(keyed(spark, root))


def calls_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Calls and mean duration per UTC hour of day and status, for staffing."""
    return ops.hourly_profile(keyed(spark, root))


def follow_up_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose latest call asked for a follow-up, with that call."""
    return ops.follow_up_worklist(keyed(spark, root))


def call_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per campaign."""
    return ops.duration_quantiles(keyed(spark, root))


def approx_distinct_clients_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Calls and an approximate count of distinct clients per region."""
    return ops.approx_distinct_clients(keyed(spark, root))


def calls_reload_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The call table after merging the re-delivered call files."""
    winners = ops.reload_winners(call_reloads(spark, root))
    return ops.upsert_reloads(keyed(spark, root), winners)


def calls_reload_changes(spark: SparkSession, root: str) -> DataFrame:
    """Calls a reload merge added or changed, with status and duration before and after."""
    winners = ops.reload_winners(call_reloads(spark, root))
    return ops.reload_changes(keyed(spark, root), winners)


def calls_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """How the keyed load treated the raw lines: loaded, or rejected per reason."""
    return ops.load_summary(ops.classified_call_lines(raw_calls(spark, root)))


def calls_reload_applied_files(spark: SparkSession, root: str) -> DataFrame:
    """Per re-delivered file: its load time, lines read and calls it won in the merge."""
    reloads = call_reloads(spark, root)
    return ops.applied_files(reloads, ops.reload_winners(reloads))
