"""Queries without reference SQL, checked against brute-force computations in Python on small tables."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pytest

from lendlake.operators.applications import type_applications
from lendlake.plans import applications, calls
from lendlake.plans.inputs import raw_applications
from tests.conftest import data_dir


def exact_quantile_bounds(values: list[float], q: float) -> tuple[float, float]:
    """The exact quantiles at q - 0.01 and q + 0.01 of the sorted values (nearest-rank)."""
    s = sorted(values)
    n = len(s)

    def at(p: float) -> float:
        p = min(max(p, 0.0), 1.0)
        return s[max(0, min(n - 1, math.ceil(p * n) - 1))]

    return at(q - 0.01), at(q + 0.01)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


def test_latest_version_brute_force(spark, root):
    typed = type_applications(raw_applications(spark, root)).collect()
    by_id = defaultdict(list)
    for r in typed:
        if r.application_id is not None:
            by_id[r.application_id].append(r)
    got = {r.application_id: r for r in applications.applications_latest_version(spark, root).collect()}
    assert set(got) == set(by_id)
    for app_id, rows in by_id.items():
        times = [r.event_ts for r in rows if r.event_ts is not None]
        latest = max(times) if times else None
        g = got[app_id]
        assert g.event_ts == latest and g.versions_count == len(rows)
        candidates = [r for r in rows if r.event_ts == latest]
        variants = {(r.customer_id, r.decision_status, r.requested_amount, r.approved_amount) for r in candidates}
        assert (g.customer_id, g.decision_status, g.requested_amount, g.approved_amount) in variants


def test_credit_score_quantiles_within_allowed_error(spark, root):
    typed = type_applications(raw_applications(spark, root)).collect()
    groups = defaultdict(list)
    for r in typed:
        if r.credit_score is not None:
            groups[r.product_type].append(r.credit_score)
    got = {r.product_type: r for r in applications.credit_score_quantiles_by_product(spark, root).collect()}
    assert set(got) == set(groups)
    for product, values in groups.items():
        g = got[product]
        assert g.scores_count == len(values)
        for q, est in [(0.25, g.p25_score), (0.5, g.p50_score), (0.75, g.p75_score)]:
            lo, hi = exact_quantile_bounds(values, q)
            assert lo <= est <= hi, (product, q, est, lo, hi)


def test_call_duration_quantiles_and_distinct_clients(spark, root):
    table = calls.calls_keyed_load(spark, root).collect()
    durations = defaultdict(list)
    clients = defaultdict(set)
    counts = defaultdict(int)
    for r in table:
        counts[r.region_code] += 1
        if r.client_id is not None:
            clients[r.region_code].add(r.client_id)
        if r.duration_sec is not None:
            durations[r.campaign_type].append(r.duration_sec)
    got = {r.campaign_type: r for r in calls.call_duration_quantiles(spark, root).collect()}
    assert set(got) == set(durations)
    for campaign, values in durations.items():
        g = got[campaign]
        assert g.calls_count == len(values)
        for q, est in [(0.5, g.p50_sec), (0.9, g.p90_sec), (0.99, g.p99_sec)]:
            lo, hi = exact_quantile_bounds(values, q)
            assert lo <= est <= hi
    est = {r.region_code: r for r in calls.approx_distinct_clients_by_region(spark, root).collect()}
    assert set(est) == set(counts)
    for region, n in counts.items():
        exact = len(clients.get(region, set()))
        assert est[region].calls_count == n
        assert abs(est[region].clients_estimate - exact) <= 0.05 * exact


EXPECTED_FIELDS = {"application_id", "customer", "loan", "scoring", "documents", "decision_status", "submitted_at"}


def _json_kind(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    return "number"


def _pairs_no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)
