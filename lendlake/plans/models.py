"""Model queries over a data root: train on the whole table and score every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.models.approval import approval_model as fit_and_score_approvals
from lendlake.models.propensity import call_response_propensity as fit_and_rank_clients
from lendlake.models.segments import applicant_segments as fit_and_assign_segments
from lendlake.operators.calls import keyed_calls
from lendlake.plans.applications import typed
from lendlake.plans.inputs import raw_calls


def approval_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the approval model and score every application."""
    return fit_and_score_approvals(typed(spark, root))


def call_response_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Train the call-response model and rank every called client."""
    return fit_and_rank_clients(keyed_calls(raw_calls(spark, root)))


def applicant_segments(spark: SparkSession, root: str) -> DataFrame:
    """Cluster applicants with k-means and assign every application a segment."""
    return fit_and_assign_segments(typed(spark, root))
