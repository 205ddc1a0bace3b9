"""Generators: domains, cross-column rules, expected rates and the same rows at any partition count."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendlake.operators import messages as msg_ops
from lendlake.operators.applications import type_applications
from lendlake.operators.calls import keyed_calls
from lendlake.sources import generators as G
from tests.compare import normalized


def test_applications_follow_the_rules_and_do_not_depend_on_partitioning(spark):
    one = G.generate_applications(spark, n=20_000, seed=5, partitions=1)
    eight = G.generate_applications(spark, n=20_000, seed=5, partitions=8)
    assert normalized(one.collect()) == normalized(eight.collect())
    typed = type_applications(one)
    assert typed.where(F.col("event_ts").isNull() | F.col("credit_score").isNull()).count() == 0
    bad_risk = typed.where(
        ~F.col("risk_level").eqNullSafe(
            F.when(F.col("credit_score") >= 720, "low").when(F.col("credit_score") >= 580, "medium").otherwise("high")
        )
    )
    assert bad_risk.count() == 0
    bad_amount = typed.where(
        F.col("approved_amount")
        != F.when(F.col("decision_status") == "approved", F.col("requested_amount")).otherwise(0.0)
    )
    assert bad_amount.count() == 0
    assert typed.agg(F.min("credit_score"), F.max("credit_score")).collect()[0] == (300, 850)
    rates = {r["risk_level"]: r["rate"] for r in typed.groupBy("risk_level").agg(F.avg("is_approved").alias("rate")).collect()}
    assert abs(rates["low"] - 0.75) < 0.03 and abs(rates["medium"] - 0.45) < 0.03 and abs(rates["high"] - 0.15) < 0.03
    assert set(r[0] for r in typed.select("region_code").distinct().collect()) == set(G.APPLICATION_REGIONS)


def test_calls_respect_the_response_rule_and_load_cleanly(spark):
    calls = G.generate_calls(spark, n=10_000, seed=2, partitions=3)
    unanswered_with_response = calls.where((F.col("call_status") != "answered") & (F.col("client_response") != "no_response"))
    assert unanswered_with_response.count() == 0
    assert keyed_calls(calls).count() == 10_000
    assert calls.select("call_id").distinct().count() == 10_000


def test_messages_flatten_to_one_row_each(spark):
    messages = G.generate_messages(spark, n=5_000, seed=3, partitions=4).select(F.col("value").cast("binary").alias("value"))
    flat = msg_ops.flat_layer(messages)
    assert flat.count() == 5_000
    assert flat.where(F.col("amount").isNull() | F.col("score").isNull()).count() == 0
    assert flat.select("document_type").distinct().collect()[0][0] == "passport"
