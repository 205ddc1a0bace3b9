"""Loan applications: the typed layer and the marts and checks built on it.

Every function takes and returns a DataFrame and runs no action.  The typed
layer (:func:`type_applications`) keeps every raw line, repeats and bad rows
included; bad values become NULL and are only counted by the quality
operators, never filtered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendlake.functions.parsing import parse_decimal, parse_flag, parse_plain_timestamp, parse_truncated_int
from lendlake.functions.rules import (
    APPROVED,
    MANUAL_REVIEW,
    REJECTED,
    approved_amount_rule,
    decision_flag,
    risk_band,
    round2,
    rounded_percent,
    score_out_of_range,
)
from lendlake.schemas import APPLICATION_COLUMNS

# Typing of the numeric and flag columns of a raw application line.
AMOUNT_COLUMNS = ["requested_amount", "approved_amount"]
WHOLE_NUMBER_COLUMNS = ["term_months", "credit_score", "processing_time_sec"]

TYPED_APPLICATION_COLUMNS = APPLICATION_COLUMNS + ["event_ts", "is_approved", "is_manual_review", "is_rejected"]


def typed_application_columns() -> dict[str, Column]:
    """Typed value of each raw application column, keyed by output name."""
    typed: dict[str, Column] = {c: F.col(c) for c in APPLICATION_COLUMNS}
    for c in AMOUNT_COLUMNS:
        typed[c] = parse_decimal(c)
    for c in WHOLE_NUMBER_COLUMNS:
        typed[c] = parse_truncated_int(c)
    typed["employee_review_flag"] = parse_flag("employee_review_flag")
    typed["event_ts"] = parse_plain_timestamp("event_time")
    typed["is_approved"] = decision_flag("decision_status", APPROVED)
    typed["is_manual_review"] = decision_flag("decision_status", MANUAL_REVIEW)
    typed["is_rejected"] = decision_flag("decision_status", REJECTED)
    return typed


def type_applications(raw: DataFrame) -> DataFrame:
    """Raw application lines -> typed, flagged layer; one row per input line.

    Amounts become doubles, term, score and processing time the integer part
    of the number, the review flag a boolean, and ``event_ts`` the event time
    read as ``yyyy-MM-dd HH:mm:ss``.  ``is_approved``, ``is_manual_review``
    and ``is_rejected`` are 1 on an exact status match, else 0.  Text
    columns are copied unchanged.  One projection: no shuffle.
    """
    typed = typed_application_columns()
    return raw.select(*[typed[c].alias(c) for c in TYPED_APPLICATION_COLUMNS])


def type_applications_once(raw: DataFrame, columns: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Typed ``columns`` for queries that filter on typed values, typing each value once.

    Spark pushes a filter below the projection that computes its columns by
    copying their expressions into the filter, so a filter on a typed
    column would run the pattern checks again.  Emitting the typed row from
    a generator (``inline``) keeps such filters above it.  The generator also
    stops column pruning, so only the named columns are typed.  Filters on
    raw columns should use :func:`type_applications`, which lets them reach
    the scan.  ``extra`` adds named columns computed in the same pass.
    """
    typed = typed_application_columns()
    fields = [typed[c].alias(c) for c in columns]
    fields += [v.alias(k) for k, v in (extra or {}).items()]
    return raw.select(F.inline(F.array(F.struct(*fields))))


# ---------------------------------------------------------------- curated layer

# Codes a curated line may carry, as they are spelled there.
APPLICATION_VOCABULARIES = {
    "region_code": ["DE-NW", "DE-SN", "FR-ARA", "ES-CT", "IT-LOM", "PL-MA", "NL-ZH", "AT-9"],
    "product_type": ["cash_loan", "credit_card", "mortgage", "car_loan", "business_loan"],
    "risk_level": ["low", "medium", "high"],
    "decision_status": [APPROVED, REJECTED, MANUAL_REVIEW],
    "channel": ["mobile", "web", "branch", "call_center", "partner"],
}
CURATED_COLUMNS = ["application_id", "event_ts", *(c for c in APPLICATION_COLUMNS if c not in ("application_id", "event_time"))]


def curated_value(column: str) -> Column:
    """A typed value as the curated layer spells it: ids and codes without surrounding spaces and in one case, blank ones NULL."""
    if column == "event_ts" or column in [*AMOUNT_COLUMNS, *WHOLE_NUMBER_COLUMNS, "employee_review_flag"]:
        return typed_application_columns()[column]
    text = F.nullif(F.trim(column), F.lit(""))
    return F.upper(text) if column == "region_code" else F.lower(text)


def curation_reasons(line: str) -> Column:
    """Every reason to reject a curated line, given as a struct; an empty array for a line to accept."""

    def reason(name: str, when: Column) -> Column:
        return F.when(when, F.lit(name))

    found = [reason(f"null_{key}", F.col(f"{line}.{key}").isNull()) for key in ("application_id", "customer_id")]
    found += [reason(f"negative_{c}", F.col(f"{line}.{c}") < 0) for c in AMOUNT_COLUMNS]
    found.append(reason("score_out_of_range", score_out_of_range(f"{line}.credit_score")))
    found += [reason(f"unknown_{c}", ~F.col(f"{line}.{c}").isin(codes)) for c, codes in APPLICATION_VOCABULARIES.items()]
    return F.array_compact(F.array(*found))


def curated_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with their curated values in ``line`` and all ``reasons`` to reject them, from one pass."""
    line = F.struct(*(curated_value(c).alias(c) for c in CURATED_COLUMNS))
    typed = raw.select(*APPLICATION_COLUMNS, F.explode(F.array(line)).alias("line"))
    return typed.select("*", F.explode(F.array(curation_reasons("line"))).alias("reasons"))


# ---------------------------------------------------------------- marts


def dm_region(typed: DataFrame) -> DataFrame:
    """Regional mart: volume, amounts, score, processing time and rates per region.

    Groups by ``region_code`` as written (NULL is a group).  Rates keep rows
    with unknown statuses in the denominator.
    """
    return typed.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("applications_count"),
        F.sum("requested_amount").alias("total_requested_amount"),
        F.sum("approved_amount").alias("total_approved_amount"),
        round2(F.avg("credit_score")).alias("avg_credit_score"),
        round2(F.avg("processing_time_sec")).alias("avg_processing_time_sec"),
        rounded_percent(F.sum("is_approved"), F.count(F.lit(1))).alias("approval_rate_percent"),
        rounded_percent(F.sum("is_manual_review"), F.count(F.lit(1))).alias("manual_review_rate_percent"),
    )


def dm_product_risk(typed: DataFrame) -> DataFrame:
    """Mart per product and stated risk level (not recomputed from the score)."""
    return typed.groupBy("product_type", "risk_level").agg(
        F.count(F.lit(1)).alias("applications_count"),
        F.sum("requested_amount").alias("total_requested_amount"),
        F.sum("approved_amount").alias("total_approved_amount"),
        round2(F.avg("credit_score")).alias("avg_credit_score"),
        rounded_percent(F.sum("is_approved"), F.count(F.lit(1))).alias("approval_rate_percent"),
        rounded_percent(F.sum("is_rejected"), F.count(F.lit(1))).alias("rejection_rate_percent"),
    )


def dm_decision_channel(typed: DataFrame) -> DataFrame:
    """Mart per sales channel and decision; the 0 approved amount of unapproved rows counts."""
    return typed.groupBy("channel", "decision_status").agg(
        F.count(F.lit(1)).alias("applications_count"),
        round2(F.avg("requested_amount")).alias("avg_requested_amount"),
        round2(F.avg("approved_amount")).alias("avg_approved_amount"),
        round2(F.avg("processing_time_sec")).alias("avg_processing_time_sec"),
    )


# ---------------------------------------------------------------- row checks


def risk_level_mismatches(typed: DataFrame) -> DataFrame:
    """Rows whose stated risk level differs from the band of their (non-NULL) score."""
    expected = risk_band("credit_score")
    return (
        typed.where(F.col("credit_score").isNotNull())
        .select("application_id", "credit_score", "risk_level", expected.alias("expected_risk_level"))
        .where(~F.col("risk_level").eqNullSafe(F.col("expected_risk_level")))
    )


def approved_amount_mismatches(typed: DataFrame) -> DataFrame:
    """Rows whose approved amount is not the requested amount (approved) or 0 (otherwise)."""
    return (
        typed.select(
            "application_id",
            "decision_status",
            "requested_amount",
            "approved_amount",
            approved_amount_rule("decision_status", "requested_amount").alias("expected_approved_amount"),
        )
        .where(~F.col("approved_amount").eqNullSafe(F.col("expected_approved_amount")))
    )


def null_keys(typed: DataFrame) -> DataFrame:
    """One row per line and missing key column (``application_id``, ``customer_id``)."""
    missing = F.filter(
        F.array(
            F.when(F.col("application_id").isNull(), F.lit("application_id")),
            F.when(F.col("customer_id").isNull(), F.lit("customer_id")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        typed.where(F.col("application_id").isNull() | F.col("customer_id").isNull())
        .select(F.explode(missing).alias("null_column"), "application_id", "customer_id", "event_time")
    )


def negative_amounts(typed: DataFrame) -> DataFrame:
    """Lines with a negative requested or approved amount, naming which (or ``both``)."""
    req_neg = F.col("requested_amount") < 0
    app_neg = F.col("approved_amount") < 0
    which = (
        F.when(req_neg & app_neg, F.lit("both"))
        .when(req_neg, F.lit("requested_amount"))
        .otherwise(F.lit("approved_amount"))
    )
    return typed.where(req_neg | app_neg).select(
        "application_id", "customer_id", "requested_amount", "approved_amount", which.alias("negative_column")
    )


def score_out_of_range_rows(typed: DataFrame, raw_score: str = "credit_score_text") -> DataFrame:
    """Lines whose typed score lies outside 300..850, with the raw score text.

    ``typed`` must carry the raw score text in column ``raw_score``.
    """
    return typed.where(score_out_of_range("credit_score")).select(
        "application_id", "credit_score", F.col(raw_score).alias("credit_score_text")
    )


# ---------------------------------------------------------------- de-duplication


def duplicate_application_ids(raw: DataFrame) -> DataFrame:
    """Ids on two or more lines, with their line count and number of distinct lines.

    Two aggregations, each combined map-side: identical lines collapse
    first (shuffled on the whole line, so one hot id spreads over many
    tasks), then the per-id counts are summed.
    """
    lines = raw.where(F.col("application_id").isNotNull()).groupBy(*APPLICATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        lines.groupBy("application_id")
        .agg(F.sum("n").alias("rows_count"), F.count(F.lit(1)).alias("versions_count"))
        .where(F.col("rows_count") >= 2)
    )


def latest_versions(typed: DataFrame) -> DataFrame:
    """One current row per application id: the version with the latest ``event_ts``.

    A single aggregation with ``max`` over a struct led by ``event_ts``
    (NULL times sort lowest, so untimed rows win only when the id has no
    timed row).  It combines map-side, so no id, however repeated, ends up
    whole in one task.
    """
    latest = F.max(
        F.struct(
            "event_ts",
            "customer_id",
            "decision_status",
            "requested_amount",
            "approved_amount",
        )
    )
    return (
        typed.where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(latest.alias("v"), F.count(F.lit(1)).alias("versions_count"))
        .select(
            "application_id",
            "v.event_ts",
            "versions_count",
            "v.customer_id",
            "v.decision_status",
            "v.requested_amount",
            "v.approved_amount",
        )
    )


# ---------------------------------------------------------------- trends and summaries


def daily_trend(typed: DataFrame) -> DataFrame:
    """Daily volume, approvals and requested amount per region (UTC dates of ``event_ts``)."""
    return (
        typed.where(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("event_date"), "region_code")
        .agg(
            F.count(F.lit(1)).alias("applications_count"),
            F.sum("is_approved").cast("bigint").alias("approved_count"),
            F.sum("requested_amount").alias("requested_total"),
        )
        .withColumn("approval_rate_percent", rounded_percent("approved_count", "applications_count"))
    )


def customer_summary(typed: DataFrame) -> DataFrame:
    """Per-customer application history.

    The distinct application count is planned by Spark as an aggregation on
    (customer, application) first, so a customer holding a large share of
    all lines is spread over many tasks before its final, pre-combined row.
    """
    return (
        typed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines_count"),
            F.count_distinct("application_id").alias("applications_count"),
            F.sum("requested_amount").alias("requested_total"),
            F.sum("approved_amount").alias("approved_total"),
            F.sum("is_approved").cast("bigint").alias("approved_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


def top_customers_by_requested(typed: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest requested total (NULL totals last, ties by id).

    The sort is a top-``n`` (each task keeps ``n`` rows, then one merge), not
    a global sort.
    """
    totals = (
        typed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("requested_amount").alias("requested_total"), F.count(F.lit(1)).alias("applications_count"))
    )
    order = [F.col("requested_total").desc_nulls_last(), F.col("customer_id").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"),
        "customer_id",
        "requested_total",
        "applications_count",
    )


def region_product_rollup(typed: DataFrame) -> DataFrame:
    """Counts and requested totals per region and product, with region subtotals and a grand total.

    ``grouping_level`` is 0 for detail rows, 1 for region subtotals and 2 for
    the grand total, so a subtotal's NULL is told apart from a NULL value.
    """
    return typed.rollup("region_code", "product_type").agg(
        (F.grouping("region_code") + F.grouping("product_type")).cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("applications_count"),
        F.sum("requested_amount").alias("requested_total"),
    ).select("grouping_level", "region_code", "product_type", "applications_count", "requested_total")


def risk_decision_matrix(raw: DataFrame) -> DataFrame:
    """Cross table of stated risk level against decision, one count column per decision."""
    status = F.col("decision_status")
    return raw.groupBy("risk_level").agg(
        F.count_if(status == APPROVED).alias("approved_count"),
        F.count_if(status == REJECTED).alias("rejected_count"),
        F.count_if(status == MANUAL_REVIEW).alias("manual_review_count"),
        F.count_if(~status.isin(APPROVED, REJECTED, MANUAL_REVIEW) | status.isNull()).alias("other_count"),
        F.count(F.lit(1)).alias("total_count"),
    )


def approval_rate_by_score_band(typed: DataFrame, band_width: int = 50) -> DataFrame:
    """Approval rate per credit-score band of ``band_width`` points (bands start at multiples)."""
    start = (F.floor(F.col("credit_score") / band_width) * band_width).cast("int")
    return (
        typed.where(F.col("credit_score").isNotNull())
        .groupBy(start.alias("band_start"))
        .agg(
            F.count(F.lit(1)).alias("applications_count"),
            F.sum("is_approved").cast("bigint").alias("approved_count"),
        )
        .select(
            "band_start",
            (F.col("band_start") + (band_width - 1)).alias("band_end"),
            "applications_count",
            "approved_count",
            rounded_percent("approved_count", "applications_count").alias("approval_rate_percent"),
        )
    )


def region_cumulative_requested(typed: DataFrame) -> DataFrame:
    """Daily requested amount per region with its running total over the region's dates.

    The window runs over the pre-aggregated (region, day) rows, so each
    window partition holds one row per day, not one per line.
    """
    daily = (
        typed.where(F.col("event_ts").isNotNull())
        .groupBy("region_code", F.to_date("event_ts").alias("event_date"))
        .agg(F.coalesce(F.sum("requested_amount"), F.lit(0.0)).alias("daily_requested"))
    )
    running = Window.partitionBy("region_code").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_requested", F.sum("daily_requested").over(running))


def median_processing_time_by_channel(typed: DataFrame) -> DataFrame:
    """Exact median processing time per channel (mean of the two middle values for an even count).

    The 32-bit values are searched in two levels so that no window ever
    holds more than 65,536 rows, however many lines or distinct values a
    channel has:

    1. values are counted per (channel, value), combined map-side;
    2. the counts are summed per (channel, high 16 bits); a window over
       those buckets finds the bucket holding each middle position and the
       count before it;
    3. only the values of those buckets (at most two per channel) are
       ranked, by a window per (channel, position).
    """
    counts = (
        typed.where(F.col("processing_time_sec").isNotNull())
        .groupBy("channel", F.col("processing_time_sec").alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("high", F.shiftright("v", 16))
    )
    buckets = counts.groupBy("channel", "high").agg(F.sum("n").alias("bucket_n"))
    by_bucket = Window.partitionBy("channel").orderBy("high")
    buckets = buckets.select(
        "channel",
        "high",
        "bucket_n",
        (F.sum("bucket_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0)) - F.col("bucket_n")).alias(
            "bucket_before"
        ),
        F.sum("bucket_n").over(Window.partitionBy("channel")).alias("total"),
    )
    # 1-based positions of the middle value(s).
    lo_pos = F.floor((F.col("total") + 1) / 2)
    hi_pos = F.floor(F.col("total") / 2) + 1
    targets = (
        buckets.select("*", lo_pos.alias("lo_pos"), hi_pos.alias("hi_pos"))
        .select("*", F.explode(F.array_distinct(F.array("lo_pos", "hi_pos"))).alias("pos"))
        .where((F.col("bucket_before") < F.col("pos")) & (F.col("pos") <= F.col("bucket_before") + F.col("bucket_n")))
        .select(F.col("channel").alias("t_channel"), F.col("high").alias("t_high"), "bucket_before", "total",
                "lo_pos", "hi_pos", "pos")
    )
    by_value = Window.partitionBy("channel", "pos").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    # A NULL channel is a group of its own, so the join matches it null-safely.
    in_target = F.col("channel").eqNullSafe(F.col("t_channel")) & (F.col("high") == F.col("t_high"))
    ranked = counts.join(targets, in_target).select(
        "channel",
        "v",
        "pos",
        "lo_pos",
        "hi_pos",
        "total",
        (F.col("bucket_before") + F.sum("n").over(by_value) - F.col("n")).alias("before"),
        (F.col("bucket_before") + F.sum("n").over(by_value)).alias("upto"),
    )
    picked = ranked.where((F.col("before") < F.col("pos")) & (F.col("pos") <= F.col("upto")))
    return picked.groupBy("channel").agg(
        F.first("total").alias("values_count"),
        (
            (F.max(F.when(F.col("pos") == F.col("lo_pos"), F.col("v")))
             + F.max(F.when(F.col("pos") == F.col("hi_pos"), F.col("v")))) / 2.0
        ).alias("median_sec"),
    )


def credit_score_quantiles_by_product(typed: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Approximate quartiles of credit scores per product (rank error at most 1/``accuracy``)."""
    q = F.percentile_approx("credit_score", [0.25, 0.5, 0.75], accuracy)
    return (
        typed.where(F.col("credit_score").isNotNull())
        .groupBy("product_type")
        .agg(F.count(F.lit(1)).alias("scores_count"), q.alias("q"))
        .select(
            "product_type",
            "scores_count",
            F.col("q")[0].cast("double").alias("p25_score"),
            F.col("q")[1].cast("double").alias("p50_score"),
            F.col("q")[2].cast("double").alias("p75_score"),
        )
    )


def repeat_applications(typed: DataFrame, within_seconds: int = 30 * 86_400) -> DataFrame:
    """Lines whose customer applied before, strictly earlier, at most ``within_seconds`` ago.

    The previous time of a line is the greatest earlier ``event_ts`` of the
    same customer.  It is found without gathering any customer's lines in
    one task: lines are first reduced to distinct (customer, time) pairs;
    the previous time inside the same UTC day comes from a window over one
    (customer, day); for the first time of a day it is the latest time of
    the customer's previous active day, from a window over one row per
    (customer, day).  The pairs are then joined back to the lines.
    """
    timed = typed.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
    day = F.to_date("event_ts")
    times = timed.groupBy("customer_id", "event_ts").agg(F.count(F.lit(1)).alias("n")).withColumn("day", day)
    in_day = Window.partitionBy("customer_id", "day").orderBy("event_ts")
    days = times.groupBy("customer_id", "day").agg(F.max("event_ts").alias("day_last_ts"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    previous_day = days.select(
        "customer_id", "day", F.lag("day_last_ts").over(by_day).alias("previous_day_last_ts")
    )
    with_previous = (
        times.select("customer_id", "event_ts", "day", F.lag("event_ts").over(in_day).alias("previous_in_day"))
        .join(previous_day, ["customer_id", "day"])
        .select(
            "customer_id",
            "event_ts",
            F.coalesce("previous_in_day", "previous_day_last_ts").alias("previous_event_ts"),
        )
        .where(F.col("previous_event_ts").isNotNull())
    )
    gap = (F.unix_micros("event_ts") - F.unix_micros("previous_event_ts")) / 1_000_000
    return (
        timed.select("customer_id", "application_id", "event_ts")
        .join(with_previous, ["customer_id", "event_ts"])
        .select(
            "customer_id",
            "application_id",
            "event_ts",
            "previous_event_ts",
            gap.try_cast("bigint").alias("gap_sec"),
        )
        .where(F.col("gap_sec") <= within_seconds)
    )
