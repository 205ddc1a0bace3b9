"""Queries over the order of events, over a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import timelines as ops
from lendlake.operators.messages import parse_messages
from lendlake.plans.applications import typed
from lendlake.plans.calls import keyed
from lendlake.plans.inputs import topic_records


def calls_peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Most calls in progress at once per region and day, and when."""
    return ops.peak_concurrency(keyed(spark, root))


def applicant_prior_history(spark: SparkSession, root: str) -> DataFrame:
    """What was known of the applicant just before each application."""
    return ops.prior_history(typed(spark, root), keyed(spark, root))


def messages_application_history(spark: SparkSession, root: str) -> DataFrame:
    """Each state of the applications on the topic with its period."""
    return ops.application_history(parse_messages(topic_records(spark, root)))


def customer_contact_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Runs of contact per person across applications, topic messages and calls."""
    return ops.contact_sessions(typed(spark, root), parse_messages(topic_records(spark, root)), keyed(spark, root))


def calls_callback_followthrough(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: share of callback requests followed by another call within 3 days."""
    return ops.callback_followthrough(keyed(spark, root))


def calls_answer_rate_by_attempt(spark: SparkSession, root: str) -> DataFrame:
    """How likely a client answers at each attempt since they last answered."""
    return ops.answer_rate_by_attempt(keyed(spark, root))
