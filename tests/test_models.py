"""Models: held-out quality against trivial baselines, and k-means assignments checked by brute force."""

from __future__ import annotations

import math
import os
import random

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lendlake.models import approval, propensity, segments
from lendlake.operators.applications import type_applications
from lendlake.operators.calls import keyed_calls
from lendlake.plans.inputs import raw_applications, raw_calls
from tests.conftest import data_dir


def test_approval_model_beats_majority_class_on_holdout(spark):
    root = os.path.join(data_dir(), "sf0.01")
    typed = type_applications(raw_applications(spark, root))
    scored = approval.approval_model(typed)
    assert scored.count() == typed.count()
    holdout = scored.where(F.col("is_holdout") & F.col("decision_status").isin(approval.DECISIONS))
    n = holdout.count()
    correct = holdout.where(F.col("predicted_decision") == F.col("decision_status")).count()
    majority = holdout.groupBy("decision_status").count().agg(F.max("count")).collect()[0][0]
    assert correct / n > majority / n + 0.05, (correct / n, majority / n)
    probs = scored.select(
        (F.col("approved_probability") + F.col("rejected_probability") + F.col("manual_review_probability")).alias("s")
    )
    assert probs.where(F.abs(F.col("s") - 1) > 1e-6).count() == 0


def _log_losses(spark_rows, rate: float) -> tuple[float, float]:
    """Mean log loss of the predicted chances, and of the constant ``rate``."""
    rows = spark_rows.select("label", "probability").collect()

    def loss(chance):
        return -sum(math.log(max(chance(r) if r.label else 1 - chance(r), 1e-12)) for r in rows) / len(rows)

    return loss(lambda r: r.probability), loss(lambda r: rate)


def test_propensity_ranks_every_client(spark):
    root = os.path.join(data_dir(), "sf0.01")
    keyed = keyed_calls(raw_calls(spark, root))
    ranked = propensity.call_response_propensity(keyed)
    assert ranked.count() == keyed.where(F.col("client_id").isNotNull()).select("client_id").distinct().count()


def test_propensity_learns_from_campaign_and_earlier_calls(spark):
    """Calls made up for this test: every fourth client tends to be interested, in one campaign more than in others."""
    draw, rows = random.Random(5), []
    for call in range(6000):
        client, campaign = draw.randrange(300), draw.choice(["deposit", "mortgage"])
        interested = draw.random() < (0.75 if client % 4 == 0 else 0.03) + (0.2 if campaign == "deposit" else 0)
        time = f"2026-05-{draw.randrange(1, 29):02}T{draw.randrange(8, 20):02}:00:00Z"
        response = "interested" if interested else "not_interested"
        rows.append((f"call_{call}", time, f"client_{client}", "DE-NW", campaign, "answered", response))
    calls = spark.createDataFrame(
        rows, "call_id string, call_time string, client_id string, region_code string, campaign_type string, call_status string, client_response string"
    )
    model, features = propensity.train_propensity(calls)
    rate = features.where("NOT is_holdout").agg(F.avg("label")).first()[0]
    learned, constant = _log_losses(propensity.score_calls(model, features).where("is_holdout"), rate)
    assert learned < 0.8 * constant, (learned, constant)


def test_propensity_scores_calls_in_a_session_with_observed_queries(spark):
    """Calls made up for this test; a session that has observed a query once can no longer be sent to tasks."""
    spark.range(3).observe(Observation(), F.count("*").alias("rows")).collect()
    rows = [(f"call_{i}", "2026-05-01T10:00:00Z", f"client_{i % 7}", "DE-NW", "deposit", "answered", "interested" if i % 3 else "callback") for i in range(60)]
    calls = spark.createDataFrame(
        rows, "call_id string, call_time string, client_id string, region_code string, campaign_type string, call_status string, client_response string"
    )
    ranked = propensity.call_response_propensity(calls).collect()
    assert len(ranked) == 7 and all(0 < r.propensity < 1 for r in ranked)


def test_contact_history_holds_earlier_days_only(spark):
    """Calls made up for this test."""
    days = [("a", 1, "interested"), ("b", 2, "callback"), ("c", 2, "interested"), ("d", 5, "interested"), ("e", None, "interested")]
    rows = [(i, day and f"2026-05-0{day}T10:00:00Z", "client_1", "x", "y", "answered", response) for i, day, response in days]
    rows.append(("f", "2026-05-09T10:00:00Z", None, "x", "y", "missed", None))
    calls = spark.createDataFrame(
        rows, "call_id string, call_time string, client_id string, region_code string, campaign_type string, call_status string, client_response string"
    )
    found = {r.call_id: (round(math.expm1(r.earlier_calls)), r.answered_share, round(r.interested_share, 3)) for r in propensity.call_features(calls).collect()}
    assert found == {"a": (0, 0, 0), "b": (1, 1, 1), "c": (1, 1, 1), "d": (3, 1, 0.667), "e": (0, 0, 0), "f": (0, 0, 0)}


def test_segments_assign_every_point_to_its_nearest_centre(spark):
    root = os.path.join(data_dir(), "sf0.001")
    typed = type_applications(raw_applications(spark, root))
    model, rows = segments.fit_segments(typed, k=4, seed=3)
    assigned = segments.assign_segments(model, rows)
    assert assigned.count() == typed.count()
    scaler = model.stages[1]
    centres = np.array([c for c in model.stages[2].clusterCenters()])
    mean = scaler.mean.toArray()
    std = scaler.std.toArray()
    points = assigned.dropna(subset=segments.SEGMENT_FEATURES).collect()
    for p in points:
        x = (np.array([p[c] for c in segments.SEGMENT_FEATURES]) - mean) / std
        d = ((centres - x) ** 2).sum(axis=1)
        assert d[p.segment] <= d.min() + 1e-9
    missing = assigned.where(F.col("segment").isNull()).count()
    assert missing == typed.count() - len(points)
