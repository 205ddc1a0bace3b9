"""Cross-source person queries on hand-made rows, checked against a brute-force pairing."""

from __future__ import annotations

import datetime as dt

from lendlake.operators.people import campaign_conversion

DAY = 86_400
T0 = dt.datetime(2026, 5, 10, 23, 59, 30)


def at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_conversion_window_edges_and_busy_people(spark):
    # Made-up calls and applications for the test.
    calls = [
        ("c1", "client_1", "answered", "deposit", 0),          # application exactly 14 days later: converts
        ("c2", "client_2", "answered", "deposit", 0),          # 14 days and 1 second later: does not
        ("c3", "client_3", "answered", "mortgage", 0),         # application at the same second: does not
        ("c4", "client_4", "answered", "mortgage", 0),         # only earlier applications: does not
        ("c5", "client_5", "answered", "mortgage", 0),         # many applications on many days: converts once
        ("c6", "client_6", "missed", "mortgage", 0),           # not answered: left out
        ("c7", "client_07", "answered", "cash_loan", 40),      # leading zero in the number: same person 7
        ("c8", "CLIENT_8", "answered", "cash_loan", 0),        # not the exact id form: left out
        ("c9", "client_9", "answered", None, 100),             # NULL campaign is a group
        ("c10", "client_5", "answered", "mortgage", 20 * DAY), # busy person, nothing after this call
    ]
    apps = [
        ("cust_1", 14 * DAY),
        ("cust_2", 14 * DAY + 1),
        ("cust_3", 0),
        ("cust_4", -5),
        ("cust_4", -3 * DAY),
        ("cust_7", 45 + 13 * DAY),
        ("cust_9", 101),
    ] + [("cust_5", k * 3_600) for k in range(1, 400)]
    call_rows = [
        (cid, client, status, campaign, at(sec).strftime("%Y-%m-%dT%H:%M:%SZ"), 10, None)
        for cid, client, status, campaign, sec in calls
    ]
    keyed = spark.createDataFrame(
        [(c[0], c[4], c[1], "DE-NW", c[3], c[2], "interested", c[5], "false") for c in call_rows],
        "call_id string, call_time string, client_id string, region_code string, campaign_type string, "
        "call_status string, client_response string, duration_sec bigint, follow_up_required string",
    )
    typed = spark.createDataFrame([(cust, at(sec)) for cust, sec in apps], "customer_id string, event_ts timestamp")

    got = {r.campaign_type: (r.answered_calls, r.converted_calls, r.conversion_rate_percent)
           for r in campaign_conversion(keyed, typed).collect()}

    # Brute force: pair every answered call with every application of its person.
    def person(x, prefix):
        import re

        m = re.fullmatch(prefix + r"([0-9]+)", x or "")
        return int(m.group(1)) if m else None

    expected = {}
    for cid, client, status, campaign, sec in calls:
        if status != "answered" or person(client, "client_") is None:
            continue
        p = person(client, "client_")
        hit = any(person(cust, "cust_") == p and 0 < s - sec <= 14 * DAY for cust, s in apps)
        a, c = expected.get(campaign, (0, 0))
        expected[campaign] = (a + 1, c + int(hit))
    expected = {k: (a, c, round(c / a * 100 + 1e-9, 2)) for k, (a, c) in expected.items()}
    assert got == expected
    assert got["deposit"] == (2, 1, 50.0)
    assert got["mortgage"] == (4, 1, 25.0)


def test_repeat_applications_edges(spark):
    from lendlake.operators.applications import repeat_applications

    # Made-up application lines for the test.
    rows = [
        ("c1", "a1", at(0)),
        ("c1", "a2", at(30 * DAY)),          # exactly 30 days after a1: listed
        ("c1", "a3", at(30 * DAY)),          # same time as a2: previous is still a1
        ("c1", "a3", at(30 * DAY)),          # repeated line: listed again
        ("c1", "a4", at(60 * DAY + 1)),      # 30 days and 1 second after a2: not listed
        ("c2", "b1", at(10)),
        ("c2", "b2", at(40)),                # 30 seconds later, across midnight: listed
        ("c3", "z1", at(5)),                 # single line: not listed
        (None, "n1", at(7)),                 # no customer: left out
        ("c2", "b3", None),                  # no time: left out
    ]
    typed = spark.createDataFrame(rows, "customer_id string, application_id string, event_ts timestamp")
    got = sorted((r.application_id, r.previous_event_ts, r.gap_sec) for r in repeat_applications(typed).collect())
    assert got == [
        ("a2", at(0), 30 * DAY),
        ("a3", at(0), 30 * DAY),
        ("a3", at(0), 30 * DAY),
        ("b2", at(10), 30),
    ]


def test_conversion_takes_person_numbers_of_any_length(spark):
    # Made-up ids for the test.
    number = "9" * 40
    calls = [("c1", f"client_00{number}"), ("c2", f"client_{number}1"), ("c3", "client_000")]
    keyed = spark.createDataFrame(
        [(call, at(0).strftime("%Y-%m-%dT%H:%M:%SZ"), client, "deposit", "answered") for call, client in calls],
        "call_id string, call_time string, client_id string, campaign_type string, call_status string",
    )
    typed = spark.createDataFrame([(f"cust_{number}", at(60)), ("cust_0", at(60))], "customer_id string, event_ts timestamp")
    assert [(r.answered_calls, r.converted_calls) for r in campaign_conversion(keyed, typed).collect()] == [(3, 2)]
