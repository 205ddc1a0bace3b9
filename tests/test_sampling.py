"""Stratified sampling: reproducible, within the allowed error per stratum, and a sub-multiset of the input."""

from __future__ import annotations

import math
import os
from collections import Counter

from lendlake.plans.applications import applications_stratified_sample
from lendlake.plans.inputs import raw_applications
from tests.conftest import data_dir


def test_sample_is_reproducible_and_within_bounds(spark):
    root = os.path.join(data_dir(), "sf0.1")
    rates = {"DE-NW": 0.2, None: 0.5}
    first = applications_stratified_sample(spark, root, rates=rates, default_rate=0.05, seed=11).collect()
    second = applications_stratified_sample(spark, root, rates=rates, default_rate=0.05, seed=11).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    other_seed = applications_stratified_sample(spark, root, rates=rates, default_rate=0.05, seed=12).collect()
    assert sorted(map(tuple, other_seed), key=str) != sorted(map(tuple, first), key=str)

    raw = raw_applications(spark, root)
    per_region = {r["region_code"]: r["count"] for r in raw.groupBy("region_code").count().collect()}
    kept = Counter(r["region_code"] for r in first)
    for region, n in per_region.items():
        rate = rates.get(region, 0.05)
        slack = 4 * math.sqrt(n * rate * (1 - rate)) + 1
        assert abs(kept.get(region, 0) - rate * n) <= slack, (region, kept.get(region, 0), rate * n)

    input_lines = Counter(map(tuple, raw.collect()))
    for line, times in Counter(map(tuple, first)).items():
        assert times <= input_lines[line]


def test_sample_keeps_all_or_nothing_at_the_extremes(spark):
    root = os.path.join(data_dir(), "sf0.001")
    everything = applications_stratified_sample(spark, root, default_rate=1.0)
    assert everything.count() == raw_applications(spark, root).count()
    assert applications_stratified_sample(spark, root, default_rate=0.0).count() == 0
    assert everything.columns == raw_applications(spark, root).columns
