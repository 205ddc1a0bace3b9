"""Call records: the keyed call table, its rejects, reloads and dashboard tables.

The call table is keyed on ``call_id``.  Spark enforces no keys, so the load
decides per line: lines with no ``call_id`` or a duration an unsigned 32-bit
column cannot hold are rejected; exact repeats collapse to one line; a
``call_id`` that still has two different lines is a key conflict and all of
its lines are rejected.  Every step is an aggregation combined map-side,
so repeated lines and hot keys are reduced before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.parsing import is_blank, parse_iso_z_timestamp, parse_uint32
from lendlake.functions.rules import ANSWERED, call_response_rule, rounded_percent
from lendlake.schemas import CALL_COLUMNS

NULL_CALL_ID = "null_call_id"
INVALID_DURATION = "invalid_duration"
KEY_CONFLICT = "key_conflict"

# Allowed values of the coded call columns, compared exactly.
CALL_VOCABULARIES = {
    "region_code": ["DE-NW", "DE-SN", "FR-ARA", "ES-CT", "IT-LOM", "PL-MA"],
    "campaign_type": ["credit_card_offer", "cash_loan", "mortgage", "insurance", "deposit"],
    "call_status": ["answered", "missed", "busy", "failed"],
    "client_response": ["interested", "not_interested", "callback", "no_response"],
    "follow_up_required": ["true", "false"],
}

KEYED_CALL_COLUMNS = CALL_COLUMNS


def stored_duration(c: str | Column = "duration_sec") -> Column:
    """Duration as the table stores it: bigint of an unsigned 32-bit number, NULL for NULL or blank text."""
    text = F.col(c) if isinstance(c, str) else c
    return parse_uint32(F.trim(text))


def duration_is_valid(c: str | Column = "duration_sec") -> Column:
    """True when the duration text is NULL, blank, or a whole number the table can hold."""
    text = F.col(c) if isinstance(c, str) else c
    return text.isNull() | is_blank(text) | stored_duration(text).isNotNull()


def line_reason(call_id: str = "call_id", duration: str = "duration_sec") -> Column:
    """First per-line reason to reject a call line, NULL when the line may load."""
    return F.when(F.col(call_id).isNull(), F.lit(NULL_CALL_ID)).when(
        ~duration_is_valid(duration), F.lit(INVALID_DURATION)
    )


def distinct_call_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw lines with how many input lines each stands for, and its per-line reject reason.

    The reason comes out of a generator so that filters on it stay above it
    and the duration pattern runs once per distinct line.
    """
    lines = raw.groupBy(*CALL_COLUMNS).agg(F.count(F.lit(1)).alias("lines_count"))
    return lines.select(*CALL_COLUMNS, "lines_count", F.inline(F.array(F.struct(line_reason().alias("reason")))))


def _versions_per_call(candidates: DataFrame) -> DataFrame:
    other = [c for c in CALL_COLUMNS if c != "call_id"]
    return candidates.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("versions"), F.max(F.struct(*other)).alias("line")
    )


def classified_call_lines(raw: DataFrame) -> DataFrame:
    """Every distinct raw line with its input line count and its final reason (NULL when it loads).

    The per-line reasons come first; among loadable lines a ``call_id`` with
    two or more distinct lines is a key conflict.  The conflict test joins
    per-id version counts (one row per id, combined map-side) back to the
    lines on ``call_id``; adaptive execution splits a skewed id's partition.
    Lines with a reason of their own stay out of the join, or those with a
    NULL ``call_id`` would all meet in one task.
    """
    lines = distinct_call_lines(raw)
    loadable = lines.where(F.col("reason").isNull())
    versions = loadable.groupBy("call_id").agg(F.count(F.lit(1)).alias("versions"))
    tested = loadable.join(versions, "call_id", "left").select(
        *CALL_COLUMNS, "lines_count", F.when(F.col("versions") > 1, F.lit(KEY_CONFLICT)).alias("reason")
    )
    return tested.unionByName(lines.where(F.col("reason").isNotNull()))


def keyed_from_classified(classified: DataFrame) -> DataFrame:
    """The call table out of classified lines: the loadable ones, duration stored as bigint."""
    return classified.where(F.col("reason").isNull()).select(
        *[(stored_duration(c) if c == "duration_sec" else F.col(c)).alias(c) for c in CALL_COLUMNS]
    )


def rejected_from_classified(classified: DataFrame) -> DataFrame:
    """The rejected lines out of classified lines, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select("reason", "lines_count", *CALL_COLUMNS)


def keyed_calls(raw: DataFrame) -> DataFrame:
    """Raw call lines -> the keyed call table, one row per accepted ``call_id``.

    Text columns are kept exactly as written; ``duration_sec`` is stored as
    bigint.  Two aggregations, both combined map-side: exact repeats
    collapse on the whole line, then each id keeps its line if it has only
    one.
    """
    candidates = distinct_call_lines(raw).where(F.col("reason").isNull())
    versions = _versions_per_call(candidates).where(F.col("versions") == 1)
    other = [c for c in CALL_COLUMNS if c != "call_id"]
    return versions.select(
        "call_id",
        *[
            (stored_duration(F.col(f"line.{c}")) if c == "duration_sec" else F.col(f"line.{c}")).alias(c)
            for c in other
        ],
    ).select(*KEYED_CALL_COLUMNS)


def rejected_call_lines(raw: DataFrame) -> DataFrame:
    """Distinct rejected lines with the reason and how many input lines each stands for."""
    return rejected_from_classified(classified_call_lines(raw))


# ---------------------------------------------------------------- dashboard


def calls_total(keyed: DataFrame) -> DataFrame:
    return keyed.agg(F.count("call_id").alias("calls_count"))


def calls_by_region(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("region_code").agg(F.count("call_id").alias("calls_count"))


def calls_by_status(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("call_status").agg(F.count("call_id").alias("calls_count"))


def calls_by_campaign_response(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("campaign_type", "client_response").agg(F.count("call_id").alias("calls_count"))


def call_duration_by_region_campaign(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("region_code", "campaign_type").agg(
        F.avg("duration_sec").alias("avg_duration_sec"), F.count("call_id").alias("calls_count")
    )


# Charts of the call-center dashboard: name -> (first dimension, second dimension).
DASHBOARD_CHARTS = {
    "total": (None, None),
    "by_region": ("region_code", None),
    "by_status": ("call_status", None),
    "by_campaign_response": ("campaign_type", "client_response"),
    "duration_by_region_campaign": ("region_code", "campaign_type"),
}
_DASHBOARD_KEYS = ["region_code", "call_status", "campaign_type", "client_response"]


def _grouping_bits(d1: str | None, d2: str | None) -> int:
    """``grouping_id`` of a chart's grouping set: one bit per key left out, first key highest."""
    n = len(_DASHBOARD_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(_DASHBOARD_KEYS) if k not in (d1, d2))


def dashboard_tables(keyed: DataFrame) -> DataFrame:
    """All five dashboard charts, stacked, from one scan and one shuffle.

    The charts are grouping sets of one aggregation; ``grouping_id`` tells
    the chart of each row, so a NULL dimension value stays a real group.
    """
    sets = [[d for d in dims if d] for dims in DASHBOARD_CHARTS.values()]
    agg = keyed.groupingSets(sets, *_DASHBOARD_KEYS).agg(
        F.grouping_id(*_DASHBOARD_KEYS).alias("gid"),
        F.count("call_id").alias("calls_count"),
        F.avg("duration_sec").alias("avg_duration_sec"),
    )

    def by_chart(value_of) -> Column:
        expr = None
        for name, (d1, d2) in DASHBOARD_CHARTS.items():
            hit = F.col("gid") == _grouping_bits(d1, d2)
            value = value_of(name, d1, d2)
            expr = F.when(hit, value) if expr is None else expr.when(hit, value)
        return expr

    def dim(c: str | None) -> Column:
        return F.col(c) if c else F.lit(None).cast("string")

    chart = by_chart(lambda name, d1, d2: F.lit(name))
    dim1 = by_chart(lambda name, d1, d2: dim(d1))
    dim2 = by_chart(lambda name, d1, d2: dim(d2))
    return agg.select(
        chart.alias("chart"),
        dim1.cast("string").alias("dim1"),
        dim2.cast("string").alias("dim2"),
        "calls_count",
        F.when(chart == "duration_by_region_campaign", F.col("avg_duration_sec")).alias("avg_duration_sec"),
    )


def chart_table(dashboard: DataFrame, chart: str) -> DataFrame:
    """One chart's table, with its own column names, out of the stacked dashboard rows."""
    d1, d2 = DASHBOARD_CHARTS[chart]
    rows = dashboard.where(F.col("chart") == chart)
    cols = []
    if d1:
        cols.append(F.col("dim1").alias(d1))
    if d2:
        cols.append(F.col("dim2").alias(d2))
    if chart == "duration_by_region_campaign":
        cols.append("avg_duration_sec")
    cols.append("calls_count")
    return rows.select(*cols)


# ---------------------------------------------------------------- checks and summaries


def response_rule_violations(keyed: DataFrame) -> DataFrame:
    """Calls carrying a response although not answered (a NULL response included)."""
    allowed = call_response_rule("call_status", "client_response")
    return keyed.where(~F.col("client_response").eqNullSafe(allowed)).select(
        "call_id", "call_status", "client_response"
    )


def unknown_values(raw: DataFrame, vocabularies: dict[str, list[str]] = CALL_VOCABULARIES) -> DataFrame:
    """Values of coded columns outside their vocabularies, with how many lines carry each."""
    entries = F.array(
        *[
            F.when(
                F.col(c).isNotNull() & ~F.col(c).isin(words),
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
            )
            for c, words in vocabularies.items()
        ]
    )
    return (
        raw.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .groupBy("e.column_name", "e.value")
        .agg(F.count(F.lit(1)).alias("lines_count"))
    )


def campaign_funnel(keyed: DataFrame) -> DataFrame:
    """Calls, answers, interest and callbacks per campaign, with answer and interest rates."""
    counts = keyed.groupBy("campaign_type").agg(
        F.count(F.lit(1)).alias("calls_count"),
        F.count_if(F.col("call_status") == ANSWERED).alias("answered_count"),
        F.count_if(F.col("client_response") == "interested").alias("interested_count"),
        F.count_if(F.col("client_response") == "callback").alias("callback_count"),
    )
    return counts.select(
        "*",
        rounded_percent("answered_count", "calls_count").alias("answer_rate_percent"),
        F.when(
            F.col("answered_count") > 0, rounded_percent("interested_count", "answered_count")
        ).alias("interest_rate_percent"),
    )


def with_call_ts(keyed: DataFrame) -> DataFrame:
    """Adds ``call_ts``: ``call_time`` read exactly as ``yyyy-MM-ddTHH:mm:ssZ`` (UTC), else NULL."""
    return keyed.withColumn("call_ts", parse_iso_z_timestamp("call_time"))


def follow_up_requested(c: str = "follow_up_required") -> Column:
    return F.lower(F.trim(F.col(c))) == "true"


def client_contact_summary(keyed: DataFrame) -> DataFrame:
    """Per client: calls, answers, follow-ups, total duration and first and last call time."""
    return (
        with_call_ts(keyed)
        .where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("calls_count"),
            F.count_if(F.col("call_status") == ANSWERED).alias("answered_count"),
            F.count_if(follow_up_requested()).alias("follow_up_count"),
            F.sum("duration_sec").alias("total_duration_sec"),
            F.min("call_ts").alias("first_call_ts"),
            F.max("call_ts").alias("last_call_ts"),
        )
    )


def hourly_profile(keyed: DataFrame) -> DataFrame:
    """Calls and mean duration per UTC hour of day and status."""
    return (
        with_call_ts(keyed)
        .where(F.col("call_ts").isNotNull())
        .groupBy(F.hour("call_ts").alias("hour_of_day"), "call_status")
        .agg(F.count(F.lit(1)).alias("calls_count"), F.avg("duration_sec").alias("avg_duration_sec"))
    )


def follow_up_worklist(keyed: DataFrame) -> DataFrame:
    """Clients whose latest call (greatest ``call_ts``, ties to the greater id) asked for a follow-up.

    ``max`` over a struct led by the call time picks the latest call in one
    map-side-combined aggregation, whatever the number of calls per client.
    """
    latest = (
        with_call_ts(keyed)
        .where(F.col("client_id").isNotNull() & F.col("call_ts").isNotNull())
        .groupBy("client_id")
        .agg(F.max(F.struct("call_ts", "call_id", "campaign_type", "call_status", "follow_up_required")).alias("c"))
    )
    return latest.where(follow_up_requested("c.follow_up_required")).select(
        "client_id", "c.call_id", "c.call_ts", "c.campaign_type", "c.call_status"
    )


def duration_quantiles(keyed: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per campaign."""
    q = F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy)
    return (
        keyed.where(F.col("duration_sec").isNotNull())
        .groupBy("campaign_type")
        .agg(F.count(F.lit(1)).alias("calls_count"), q.alias("q"))
        .select(
            "campaign_type",
            "calls_count",
            F.col("q")[0].cast("double").alias("p50_sec"),
            F.col("q")[1].cast("double").alias("p90_sec"),
            F.col("q")[2].cast("double").alias("p99_sec"),
        )
    )


def approx_distinct_clients(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact calls and a HyperLogLog++ estimate of distinct clients per region."""
    return keyed.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("calls_count"),
        F.approx_count_distinct("client_id", rsd).cast("double").alias("clients_estimate"),
    )


# ---------------------------------------------------------------- reloads


def winning_lines(reloads: DataFrame) -> DataFrame:
    """Winning re-delivered line per ``call_id``, as delivered: latest ``loaded_at``, ties to the greater file name.

    Lines with an invalid duration are ignored; exact repeats inside a file
    are the same struct, so they count once.  One aggregation, combined
    map-side.
    """
    other = [c for c in CALL_COLUMNS if c != "call_id"]
    valid = reloads.where(F.col("call_id").isNotNull() & duration_is_valid("duration_sec"))
    best = valid.groupBy("call_id").agg(F.max(F.struct("loaded_at", "file_name", *other)).alias("w"))
    return best.select("call_id", *(F.col(f"w.{c}").alias(c) for c in [*other, "loaded_at", "file_name"]))


def with_stored_duration(lines: DataFrame) -> DataFrame:
    """Valid call lines with their duration as the call table stores it."""
    return lines.withColumn("duration_sec", stored_duration("duration_sec"))


def reload_winners(reloads: DataFrame) -> DataFrame:
    """The winning re-delivered lines as rows of the call table."""
    return with_stored_duration(winning_lines(reloads))


def upsert_reloads(keyed: DataFrame, winners: DataFrame) -> DataFrame:
    """The call table after merging re-delivered lines: winners replace or add rows.

    Unchanged rows are the table minus the winners' ids (an anti join that
    adaptive execution broadcasts when the winners are small, so the big
    table is not shuffled), then the winners are appended.
    """
    untouched = keyed.join(winners.select("call_id"), "call_id", "left_anti").withColumn(
        "loaded_at", F.lit(None).cast("timestamp")
    )
    return untouched.select(*KEYED_CALL_COLUMNS, "loaded_at").unionByName(
        winners.select(*KEYED_CALL_COLUMNS, "loaded_at")
    )


def applied_files(reloads: DataFrame, winners: DataFrame) -> DataFrame:
    """Which delivered files the merge applied: lines read and calls won per file."""
    read = reloads.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("lines_read"))
    won = winners.groupBy("file_name").agg(F.count(F.lit(1)).alias("calls_applied"))
    return read.join(won, "file_name", "left").select(
        "file_name", "loaded_at", "lines_read", F.coalesce("calls_applied", F.lit(0)).alias("calls_applied")
    )


def reload_changes(keyed: DataFrame, winners: DataFrame) -> DataFrame:
    """Calls a merge added, and calls it changed in any column (NULLs equal)."""
    before = keyed.join(winners.select("call_id"), "call_id", "left_semi")
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in KEYED_CALL_COLUMNS])
    joined = winners.join(b, winners["call_id"] == b["b_call_id"], "left")
    same = None
    for c in KEYED_CALL_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"b_{c}"))
        same = eq if same is None else same & eq
    kind = F.when(F.col("b_call_id").isNull(), F.lit("added")).when(~same, F.lit("changed"))
    return (
        joined.select(
            "call_id",
            kind.alias("change_type"),
            F.col("b_call_status").alias("before_call_status"),
            F.col("call_status").alias("after_call_status"),
            F.col("b_duration_sec").alias("before_duration_sec"),
            F.col("duration_sec").alias("after_duration_sec"),
        )
        .where(F.col("change_type").isNotNull())
    )


def load_summary(classified: DataFrame) -> DataFrame:
    """Outcome of a keyed load: input lines and distinct lines loaded or rejected per reason."""
    outcome = F.coalesce(F.col("reason"), F.lit("loaded"))
    return classified.groupBy(outcome.alias("outcome")).agg(
        F.sum("lines_count").cast("bigint").alias("lines_count"),
        F.count(F.lit(1)).alias("distinct_lines"),
    )
