"""Streams that wait for what follows: a decision after a review began, an application after a call.

Each keeps what it has seen per key in its state store and hands on the keys a
batch changed. What follows from them is worked out when the output is read, so
the result depends on neither batches nor restarts nor the order of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from lendlake.functions.parsing import parse_iso_z_timestamp, parse_plain_timestamp
from lendlake.functions.rules import ANSWERED, MANUAL_REVIEW, person_digits
from lendlake.operators.messages import parse_messages
from lendlake.operators.people import CLIENT_PREFIX, CUSTOMER_PREFIX, DAY_SECONDS
from lendlake.sources.tables import write_parquet
from lendlake.streaming.jobs import BATCH_COLUMN, start_appending

REVIEW_LIMIT_SECONDS = 2 * DAY_SECONDS
APPLICATION_WINDOW_SECONDS = 14 * DAY_SECONDS


def _seconds(count: int) -> Column:
    return F.make_dt_interval(secs=F.lit(count))


# ---------------------------------------------------------------- reviews


def _reviews(records: str) -> Column:
    """Reviews of an application as ``(review_since, customer_id, ended)``, from its sorted records."""

    def opens_or_ends(record: Column, at: Column) -> Column:
        return F.coalesce(F.get(F.col(records), at - 1)["in_review"] != record["in_review"], F.lit(True))

    turns = F.filter(records, opens_or_ends)
    ends = F.concat(F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))), F.array(F.lit(None)))
    spans = F.zip_with(
        turns,
        ends,
        lambda turn, end: F.struct(
            turn["timestamp"].alias("review_since"), turn["customer_id"].alias("customer_id"), end["timestamp"].alias("ended"), turn["in_review"].alias("in_review")
        ),
    )
    return F.filter(spans, lambda span: span["in_review"])


def start_review_tracking(
    records: DataFrame, reviews_path: str, checkpoint: str, limit_seconds: int = REVIEW_LIMIT_SECONDS, trigger: dict | None = None
) -> StreamingQuery:
    """Follow the manual reviews of every application on the topic; :func:`overdue_reviews` reads those without a decision in time.

    The state holds an application's distinct decisions with their place on the
    topic, since a record read late may end a review, or open one, in their midst.
    """
    decision = F.lower(F.trim("msg.decision_status"))
    counts = F.col("msg.application_id").isNotNull() & decision.isNotNull()
    record = F.struct(
        "timestamp", "partition", "offset", (decision == MANUAL_REVIEW).alias("in_review"), F.col("msg.customer.customer_id").alias("customer_id")
    )
    histories = (
        parse_messages(records)
        .groupBy(F.when(counts, F.col("msg.application_id")).alias("application_id"))
        .agg(F.max("timestamp").alias("latest"), F.collect_set(F.when(counts, record)).alias("records"))
    )

    def write_batch(batch: DataFrame, folder: str) -> None:
        reviews = batch.withColumn("records", F.array_sort("records")).withColumn("reviews", _reviews("records"))
        late = F.filter("reviews", lambda r: r["ended"].isNull() | (r["ended"] > r["review_since"] + _seconds(limit_seconds)))
        write_parquet(reviews.select("application_id", "latest", late.alias("reviews")), folder)

    return start_appending(histories, "update", write_batch, reviews_path, checkpoint, trigger)


def overdue_reviews(spark: SparkSession, reviews_path: str, limit_seconds: int = REVIEW_LIMIT_SECONDS) -> DataFrame:
    """Reviews that had no decision within the limit, as of the newest record read from the topic.

    The clock is the topic's: a review falls due when any later record passes
    its limit, and is gone again once a decision in time turns up.
    """
    stored = spark.read.parquet(reviews_path)
    newest = stored.groupBy("application_id").agg(F.max_by("reviews", BATCH_COLUMN).alias("reviews"))
    reviews = newest.where(F.col("application_id").isNotNull()).select("application_id", F.inline("reviews"))
    due = F.col("review_since") + _seconds(limit_seconds)
    clock = stored.agg(F.max("latest")).scalar()
    return reviews.where(due < clock).select("application_id", "customer_id", "review_since", due.alias("overdue_since"))


# ---------------------------------------------------------------- calls and applications


def start_contact_tracking(
    calls: DataFrame, applications: DataFrame, contacts_path: str, checkpoint: str, lateness: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Follow answered calls and applications per person, from two streams of raw lines.

    Repeated lines are one contact, and an application moment keeps its least
    id. With ``lateness`` (such as ``"2 days"``) contacts older than that leave
    the state, and lines that come later still are dropped; without it every
    line counts. :func:`calls_with_applications` matches the contacts.
    """
    called = calls.where(F.col("call_status") == ANSWERED).select(
        person_digits("client_id", CLIENT_PREFIX).alias("person"),
        parse_iso_z_timestamp("call_time").alias("contact_ts"),
        F.struct("call_id", "client_id", "campaign_type").alias("call"),
        F.lit(None).cast("string").alias("application_id"),
    )
    applied = applications.select(
        person_digits("customer_id", CUSTOMER_PREFIX).alias("person"),
        parse_plain_timestamp("event_time").alias("contact_ts"),
        F.lit(None).cast(called.schema["call"].dataType).alias("call"),
        "application_id",
    )
    contacts = called.unionByName(applied).where(F.col("person").isNotNull() & F.col("contact_ts").isNotNull())
    if lateness:
        contacts = contacts.withWatermark("contact_ts", lateness)
    distinct = contacts.groupBy("person", "contact_ts", "call").agg(F.min("application_id").alias("application_id"))
    return start_appending(distinct, "update", write_parquet, contacts_path, checkpoint, trigger)


def calls_with_applications(spark: SparkSession, contacts_path: str, within_seconds: int = APPLICATION_WINDOW_SECONDS) -> DataFrame:
    """Answered calls with the person's first application after them, if it came in time.

    Contacts are ordered within a person's day; the first application of later
    days is looked up on one row per day, so no task gets all contacts of a
    busy person.
    """
    second = F.unix_seconds("contact_ts")
    application = F.struct(F.col("second"), F.col("application_id"))
    contacts = (
        spark.read.parquet(contacts_path)
        .groupBy("person", "contact_ts", "call")
        .agg(F.min("application_id").alias("application_id"))
        .withColumns({"second": second, "day": F.floor(second / DAY_SECONDS)})
        .withColumn("application", F.when(F.col("call").isNull(), application))
        .repartition("person", "day")
    )
    # Newest first: the frame then only grows from row to row.
    later_days = Window.partitionBy("person").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later_today = Window.partitionBy("person", "day").orderBy(-F.col("second")).rangeBetween(Window.unboundedPreceding, -1)
    days = contacts.groupBy("person", "day").agg(F.min("application").alias("first"))
    following = days.select("person", "day", F.min("first").over(later_days).alias("next_days"))
    matched = (
        contacts.withColumn("today", F.min("application").over(later_today))
        .where(F.col("call").isNotNull())
        .join(following, ["person", "day"])
        .withColumn("next", F.coalesce("today", "next_days"))
    )
    return matched.where(F.col("next.second") - F.col("second") <= within_seconds).select(
        "call.*",
        F.col("contact_ts").alias("call_ts"),
        F.timestamp_seconds("next.second").alias("first_application_ts"),
        F.col("next.application_id").alias("application_id"),
    )
