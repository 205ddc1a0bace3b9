"""Queries over the order of events, against direct SQL and for one person who holds most rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import duckdb
import pytest
from lendlake.operators.messages import parse_messages
from lendlake.plans import  runs, timelines
from lendlake.plans import timelines_sql as sql
from tests.compare import duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_clients_of_any_period_within_five_percent(spark, folder):
    root = os.path.join(data_dir(), folder)
    _, rows = duckdb_rows(
        root,
        f"""WITH {sql.KEYED}, c AS (SELECT region_code, client_id, CAST(ts AS DATE) AS day
          FROM (SELECT *, {sql.CALL_TS} AS ts FROM keyed) WHERE ts IS NOT NULL),
        ends AS (SELECT DISTINCT region_code, day, n FROM c, (VALUES (1), (7), (30)) lengths(n))
        SELECT e.region_code, e.day, e.n, count(DISTINCT client_id) FROM ends e
        JOIN c ON c.region_code IS NOT DISTINCT FROM e.region_code AND c.day BETWEEN e.day - e.n + 1 AND e.day GROUP BY ALL""",
    )
    exact = {row[:3]: row[3] for row in rows}
    found = {tuple(row)[:3]: row.clients_estimate for row in runs.distinct_clients_any_period(spark, root).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - count) <= 0.05 * count for key, count in exact.items())


def test_history_is_not_sent_whole_to_every_task(spark, sf001):
    plan = timelines.messages_application_history(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
