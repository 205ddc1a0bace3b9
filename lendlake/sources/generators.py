"""Distributed generators of test input: loan applications, call records and loan messages.

Rows are built on the executors from ``spark.range``; every random draw is
a hash of (seed, field, row number), so the same seed gives the same rows
for any number of partitions or executors.  Output columns are text, as
the raw files hold them (messages are JSON text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.rules import call_response_rule, risk_band

# Value domains of the generated rows.
APPLICATION_REGIONS = ["DE-NW", "DE-SN", "FR-ARA", "ES-CT", "IT-LOM", "PL-MA", "NL-ZH", "AT-9"]
CALL_REGIONS = ["DE-NW", "DE-SN", "FR-ARA", "ES-CT", "IT-LOM", "PL-MA"]
PRODUCTS = ["cash_loan", "credit_card", "mortgage", "car_loan", "business_loan"]
TERMS = [6, 12, 24, 36, 48, 60]
CHANNELS = ["mobile", "web", "branch", "call_center", "partner"]
CAMPAIGNS = ["credit_card_offer", "cash_loan", "mortgage", "insurance", "deposit"]
CALL_STATUSES = ["answered", "missed", "busy", "failed"]
RESPONSES = ["interested", "not_interested", "callback", "no_response"]
RISK_LEVELS = ["low", "medium", "high"]
DECISIONS = ["approved", "rejected", "manual_review"]
DOCUMENT_STATUSES = ["verified", "pending", "rejected"]

# Decision weights in percent (approved, rejected, manual_review) per risk level.
DECISION_WEIGHTS = {"low": (75, 10, 15), "medium": (45, 25, 30), "high": (15, 55, 30)}

START = "2026-05-01 00:00:00"


def draw(seed: int, field: str, row: Column) -> Column:
    """A non-negative 32-bit draw fixed by (seed, field, row): the first 8 hex digits of an MD5."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def uniform_int(seed: int, field: str, row: Column, lo: int, hi: int) -> Column:
    """Uniform integer in ``lo..hi``, both ends included."""
    return F.lit(lo) + draw(seed, field, row) % F.lit(hi - lo + 1)


def pick(seed: int, field: str, row: Column, values: list) -> Column:
    """Uniform pick from ``values``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw(seed, field, row) % len(values) + 1).cast("int"))


def weighted_decision(seed: int, row: Column, risk: Column) -> Column:
    """Decision drawn with the weights of the row's risk level."""
    h = draw(seed, "decision", row) % 100
    expr = None
    for level, (approved, rejected, _manual) in DECISION_WEIGHTS.items():
        choice = (
            F.when(h < approved, F.lit("approved"))
            .when(h < approved + rejected, F.lit("rejected"))
            .otherwise(F.lit("manual_review"))
        )
        expr = F.when(risk == level, choice) if expr is None else expr.when(risk == level, choice)
    return expr


def _time_text(seconds: Column, layout: str) -> Column:
    return F.date_format(F.timestamp_seconds(F.unix_timestamp(F.lit(START)) + seconds), layout)


def generate_applications(spark: SparkSession, n: int = 700_000, seed: int = 1,
                          partitions: int | None = None, span_seconds: int = 2_500_000) -> DataFrame:
    """Loan application lines: score sets the risk band, risk weights the decision, decision sets the approved amount."""
    rows = spark.range(0, n, 1, partitions)
    i = F.col("id")
    score = uniform_int(seed, "score", i, 300, 850)
    requested = uniform_int(seed, "amount", i, 500, 50_000)
    built = rows.select(
        i,
        score.alias("score"),
        requested.alias("requested"),
        risk_band(score).alias("risk_level"),
    ).withColumn("decision_status", weighted_decision(seed, i, F.col("risk_level")))
    return built.select(
        F.format_string("app_20260501_%08d", i).alias("application_id"),
        _time_text(uniform_int(seed, "time", i, 0, span_seconds), "yyyy-MM-dd HH:mm:ss").alias("event_time"),
        F.concat(F.lit("cust_"), uniform_int(seed, "customer", i, 10_000, 999_999).cast("string")).alias("customer_id"),
        pick(seed, "region", i, APPLICATION_REGIONS).alias("region_code"),
        pick(seed, "product", i, PRODUCTS).alias("product_type"),
        F.col("requested").cast("string").alias("requested_amount"),
        pick(seed, "term", i, TERMS).cast("string").alias("term_months"),
        F.col("score").cast("string").alias("credit_score"),
        "risk_level",
        "decision_status",
        F.when(F.col("decision_status") == "approved", F.col("requested")).otherwise(F.lit(0)).cast("string").alias(
            "approved_amount"
        ),
        pick(seed, "channel", i, CHANNELS).alias("channel"),
        pick(seed, "review", i, ["true", "false"]).alias("employee_review_flag"),
        uniform_int(seed, "processing", i, 1, 180).cast("string").alias("processing_time_sec"),
    )


def generate_calls(spark: SparkSession, n: int = 400_000, seed: int = 1,
                   partitions: int | None = None, span_seconds: int = 2_500_000) -> DataFrame:
    """Call record lines: only answered calls carry a response; others get ``no_response``."""
    rows = spark.range(0, n, 1, partitions)
    i = F.col("id")
    status = pick(seed, "status", i, CALL_STATUSES)
    response = pick(seed, "response", i, RESPONSES)
    return rows.select(
        F.format_string("call_20260501_%08d", i).alias("call_id"),
        _time_text(F.lit(8 * 3600) + uniform_int(seed, "time", i, 0, span_seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(
            "call_time"
        ),
        F.concat(F.lit("client_"), uniform_int(seed, "client", i, 1_000, 999_999).cast("string")).alias("client_id"),
        pick(seed, "region", i, CALL_REGIONS).alias("region_code"),
        pick(seed, "campaign", i, CAMPAIGNS).alias("campaign_type"),
        status.alias("call_status"),
        call_response_rule(status, response).alias("client_response"),
        uniform_int(seed, "duration", i, 5, 900).cast("string").alias("duration_sec"),
        pick(seed, "follow_up", i, ["true", "false"]).alias("follow_up_required"),
    )


def generate_messages(spark: SparkSession, n: int = 250_000, seed: int = 1,
                      partitions: int | None = None, span_seconds: int = 2_000_000) -> DataFrame:
    """Loan-application messages as JSON text in ``value``, one passport document each.

    Score, risk level and decision are drawn independently of each other.
    """
    rows = spark.range(0, n, 1, partitions)
    i = F.col("id")
    message = F.struct(
        F.format_string("loan_%08d", i).alias("application_id"),
        F.struct(
            F.concat(F.lit("cust_"), uniform_int(seed, "customer", i, 1_000, 999_999).cast("string")).alias(
                "customer_id"
            ),
            pick(seed, "region", i, CALL_REGIONS).alias("region"),
        ).alias("customer"),
        F.struct(
            uniform_int(seed, "amount", i, 500, 50_000).cast("int").alias("amount"),
            pick(seed, "term", i, TERMS).alias("term_months"),
        ).alias("loan"),
        F.struct(
            uniform_int(seed, "score", i, 300, 850).cast("int").alias("score"),
            pick(seed, "risk", i, RISK_LEVELS).alias("risk_level"),
        ).alias("scoring"),
        F.array(
            F.struct(F.lit("passport").alias("type"), pick(seed, "document", i, DOCUMENT_STATUSES).alias("status"))
        ).alias("documents"),
        pick(seed, "decision", i, DECISIONS).alias("decision_status"),
        _time_text(uniform_int(seed, "time", i, 0, span_seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("submitted_at"),
    )
    return rows.select(F.to_json(message).alias("value"))
