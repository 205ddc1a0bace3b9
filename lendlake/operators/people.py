"""Queries across applications, topic messages and calls, joined on the person behind the ids.

``cust_<n>`` in applications and messages and ``client_<n>`` in calls
denote the same person ``n``.  Only ids of exactly that form are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.rules import ANSWERED, person_digits, person_number, rounded_percent
from lendlake.operators.calls import with_call_ts

CUSTOMER_PREFIX = "cust_"
CLIENT_PREFIX = "client_"
DAY_SECONDS = 86_400
CONVERSION_WINDOW_SECONDS = 14 * DAY_SECONDS


def _day(ts: str) -> F.Column:
    return F.floor(F.unix_seconds(F.col(ts)) / DAY_SECONDS).cast("bigint")


def campaign_conversion(keyed_calls: DataFrame, typed_applications: DataFrame,
                        window_seconds: int = CONVERSION_WINDOW_SECONDS) -> DataFrame:
    """Share of answered calls per campaign followed by an application of the same person.

    A call converts when the person applies later than the call by at most
    ``window_seconds``.  Instead of pairing every call with every application
    of its person (a person may hold a large share of all lines), the
    applications are reduced to one row per person and UTC day holding the
    day's first and last time.  Each call is matched against exactly the
    days its window touches, an equi-join on (person, day) with a bounded
    number of candidates per call:

    * on the call's own day an application after the call exists iff the
      day's last time is later than the call;
    * on the window's last day one inside the window exists iff the day's
      first time is within the window;
    * any application on a day in between is inside the window.
    """
    calls = (
        with_call_ts(keyed_calls)
        .where((F.col("call_status") == ANSWERED) & F.col("call_ts").isNotNull())
        .withColumn("person", person_digits("client_id", CLIENT_PREFIX))
        .where(F.col("person").isNotNull())
        .select("call_id", "campaign_type", "person", "call_ts")
    )
    app_days = (
        typed_applications.where(F.col("event_ts").isNotNull())
        .withColumn("person", person_digits("customer_id", CUSTOMER_PREFIX))
        .where(F.col("person").isNotNull())
        .groupBy("person", _day("event_ts").alias("day"))
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )
    window_end = F.col("call_ts") + F.make_dt_interval(secs=F.lit(window_seconds))
    first_day = _day("call_ts")
    last_day = F.floor((F.unix_seconds(F.col("call_ts")) + window_seconds) / DAY_SECONDS).cast("bigint")
    candidates = calls.select(
        "*",
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        window_end.alias("window_end"),
        F.explode(F.sequence(first_day, last_day)).alias("day"),
    )
    matched = candidates.join(app_days, ["person", "day"], "left")
    hit = F.col("first_ts").isNotNull() & (
        ((F.col("day") == F.col("first_day")) & (F.col("last_ts") > F.col("call_ts")))
        | ((F.col("day") == F.col("last_day")) & (F.col("first_ts") <= F.col("window_end")))
        | ((F.col("day") > F.col("first_day")) & (F.col("day") < F.col("last_day")))
    )
    per_call = matched.groupBy("call_id", "campaign_type").agg(F.max(hit.cast("int")).alias("converted"))
    return (
        per_call.groupBy("campaign_type")
        .agg(F.count(F.lit(1)).alias("answered_calls"), F.sum("converted").cast("bigint").alias("converted_calls"))
        .withColumn("conversion_rate_percent", rounded_percent("converted_calls", "answered_calls"))
    )


_CONTACT_COLUMNS = [
    ("application_lines", T.LongType()),
    ("applications_count", T.LongType()),
    ("message_records", T.LongType()),
    ("calls_count", T.LongType()),
    ("answered_calls", T.LongType()),
    ("last_event_ts", T.TimestampType()),
    ("last_call_ts", T.TimestampType()),
]


def _with_all_contact_columns(df: DataFrame) -> DataFrame:
    cols = [F.col("customer_number")]
    for name, kind in _CONTACT_COLUMNS:
        cols.append(F.col(name) if name in df.columns else F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def contact_360(typed_applications: DataFrame, parsed_messages: DataFrame, keyed_calls: DataFrame) -> DataFrame:
    """One row per person across applications, topic messages and calls.

    Each source is aggregated per person first (combined map-side), then the
    three small per-person tables are stacked and summed in one more
    aggregation, instead of joining the raw sources.
    """
    apps = (
        typed_applications.withColumn("customer_number", person_number("customer_id", CUSTOMER_PREFIX))
        .where(F.col("customer_number").isNotNull())
        .groupBy("customer_number")
        .agg(
            F.count(F.lit(1)).alias("application_lines"),
            F.count_distinct("application_id").alias("applications_count"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    msgs = (
        parsed_messages.withColumn("customer_number", person_number("msg.customer.customer_id", CUSTOMER_PREFIX))
        .where(F.col("customer_number").isNotNull())
        .groupBy("customer_number")
        .agg(F.count(F.lit(1)).alias("message_records"))
    )
    calls = (
        with_call_ts(keyed_calls)
        .withColumn("customer_number", person_number("client_id", CLIENT_PREFIX))
        .where(F.col("customer_number").isNotNull())
        .groupBy("customer_number")
        .agg(
            F.count(F.lit(1)).alias("calls_count"),
            F.count_if(F.col("call_status") == ANSWERED).alias("answered_calls"),
            F.max("call_ts").alias("last_call_ts"),
        )
    )
    stacked = (
        _with_all_contact_columns(apps)
        .unionByName(_with_all_contact_columns(msgs))
        .unionByName(_with_all_contact_columns(calls))
    )
    counts = [n for n, kind in _CONTACT_COLUMNS if kind == T.LongType()]
    times = [n for n, kind in _CONTACT_COLUMNS if kind == T.TimestampType()]
    return stacked.groupBy("customer_number").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.max(c).alias(c) for c in times],
    )
