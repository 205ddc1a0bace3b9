"""Data-quality reports and profiles.

Reports are computed in one aggregation pass (one scan, one tiny shuffle)
and then unpivoted into ``metric_name, metric_value`` rows, so a report
never scans its input once per metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.parsing import (
    DECIMAL_PATTERN,
    INT_MAX,
    INT_MIN,
    LONG_MAX,
    LONG_MIN,
    WHOLE_19_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    PLAIN_TIMESTAMP_PATTERN,
    is_blank,
    parse_iso_timestamp,
    parse_plain_timestamp,
)
from lendlake.functions.rules import score_out_of_range

REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Metrics of the applications quality report, in report order.
APPLICATION_METRICS = [
    "input_rows",
    "null_application_id",
    "null_customer_id",
    "negative_requested_amount",
    "negative_approved_amount",
    "invalid_credit_score",
    "duplicate_application_id",
    "min_event_time",
    "max_event_time",
]

# Metrics of the flat message quality report, in report order.
MESSAGE_METRICS = [
    "flat_rows_count",
    "unique_applications_count",
    "unique_customers_count",
    "regions_count",
    "risk_levels_count",
]


def distinct_with_null(c: str) -> Column:
    """Exact number of distinct values of ``c``, NULL counting as one value."""
    return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint")


def _unpivot_metrics(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of text metrics into ``metric_name, metric_value`` rows, in order."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.select(F.expr(f"stack({len(names)}, {pairs}) as (metric_name, metric_value)"))


def applications_quality_report(typed: DataFrame) -> DataFrame:
    """Nine-metric report over the typed applications layer; never fails, also on empty input."""
    totals = typed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("application_id").isNull()).alias("null_application_id"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.count_if(F.col("requested_amount") < 0).alias("negative_requested_amount"),
        F.count_if(F.col("approved_amount") < 0).alias("negative_approved_amount"),
        F.count_if(score_out_of_range("credit_score")).alias("invalid_credit_score"),
        (F.count(F.lit(1)) - F.coalesce(distinct_with_null("application_id"), F.lit(0))).alias(
            "duplicate_application_id"
        ),
        F.date_format(F.min("event_ts"), REPORT_TIME_FORMAT).alias("min_event_time"),
        F.date_format(F.max("event_ts"), REPORT_TIME_FORMAT).alias("max_event_time"),
    )
    as_text = totals.select(*[F.col(n).cast("string").alias(n) for n in APPLICATION_METRICS])
    return _unpivot_metrics(as_text, APPLICATION_METRICS)


def message_quality_report(flat: DataFrame) -> DataFrame:
    """Five-metric report over the flat message layer; zeros on empty input."""
    totals = flat.agg(
        F.count(F.lit(1)).alias("flat_rows_count"),
        F.coalesce(distinct_with_null("application_id"), F.lit(0)).alias("unique_applications_count"),
        F.coalesce(distinct_with_null("customer_id"), F.lit(0)).alias("unique_customers_count"),
        F.coalesce(distinct_with_null("region_code"), F.lit(0)).alias("regions_count"),
        F.coalesce(distinct_with_null("risk_level"), F.lit(0)).alias("risk_levels_count"),
    )
    as_text = totals.select(*[F.col(n).cast("string").alias(n) for n in MESSAGE_METRICS])
    return _unpivot_metrics(as_text, MESSAGE_METRICS)


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile of every column: NULLs, blanks, distinct values and value lengths.

    Columns are unpivoted to (column, value) pairs and counted per pair
    first (combined map-side, shuffled on the pair), so distinct counts are
    exact without gathering any column in one task.
    """
    columns = raw.columns
    pairs = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    profile = per_value.groupBy("column_name").agg(
        F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.sum(F.when(value.rlike(r"^\s*$"), F.col("n")).otherwise(0)).cast("bigint").alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
    )
    # Columns with no rows at all still get a profile row.
    names = raw.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(profile, "column_name", "left").select(
        "column_name",
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce("blank_count", F.lit(0)).cast("bigint").alias("blank_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
    )


# Candidate types of schema inference are tried in this order: int, bigint,
# double, boolean, timestamp; a column fitting none is string.


def _value_class(value: Column) -> Column:
    """Narrowest candidate type a single non-empty value satisfies, as a bit.

    int values also satisfy bigint and double, and bigint values double, so
    the narrowest class says everything about a value; booleans and
    timestamps are never numbers.  The CASE stops at the first match, and
    each pattern is tested once.
    """
    whole = value.cast("decimal(20,0)")
    number = value.cast("double")

    def either(fits: Column, kind: int) -> Column:
        return F.when(fits, F.lit(kind)).otherwise(F.lit(32))

    whole_class = (
        F.when(whole.between(F.lit(INT_MIN), F.lit(INT_MAX)), F.lit(1))
        .when(whole.between(F.lit(LONG_MIN), F.lit(LONG_MAX)), F.lit(2))
        .otherwise(F.lit(4))
    )
    return (
        F.when(value.rlike(WHOLE_19_PATTERN), whole_class)
        .when(value.rlike(DECIMAL_PATTERN), either(F.abs(number) < F.lit(float("inf")), 4))
        .when(F.lower(value).isin("true", "false"), F.lit(8))
        .when(value.rlike(PLAIN_TIMESTAMP_PATTERN), either(parse_plain_timestamp(value).isNotNull(), 16))
        .when(value.rlike(ISO_TIMESTAMP_PATTERN), either(parse_iso_timestamp(value).isNotNull(), 16))
        .otherwise(F.lit(32))
    )


def _type_of_classes(classes: Column) -> Column:
    """Inferred type from the OR of the value classes seen in a column (0 = no values)."""
    return (
        F.when(classes == 0, F.lit("string"))
        .when(classes == 1, F.lit("int"))
        .when(classes.bitwiseAND(F.lit(~3)) == 0, F.lit("bigint"))
        .when(classes.bitwiseAND(F.lit(~7)) == 0, F.lit("double"))
        .when(classes == 8, F.lit("boolean"))
        .when(classes == 16, F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


def infer_schema(raw: DataFrame) -> DataFrame:
    """Infer a type per text column, as a header-CSV read with inference would.

    Columns are unpivoted to (column, value) pairs, each non-empty value is
    classified once by one small expression, and the classes seen are OR-ed
    per column in an aggregation combined map-side (one row per column and
    task reaches the shuffle).  The first candidate type every value
    satisfies follows from that set.
    """
    columns = raw.columns
    pairs = raw.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(i).alias("column_position"), F.col(c).alias("value")) for i, c in enumerate(columns, 1)]
            )
        ).alias("p")
    ).select("p.column_position", "p.value")
    present = pairs.where(F.col("value").isNotNull() & (F.col("value") != F.lit("")))
    seen = present.groupBy("column_position").agg(F.bit_or(_value_class(F.col("value"))).alias("classes"))
    names = raw.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(columns, 1)], "column_position int, column_name string"
    )
    return names.join(seen, "column_position", "left").select(
        "column_position",
        "column_name",
        _type_of_classes(F.coalesce(F.col("classes"), F.lit(0))).alias("inferred_type"),
    )


# Raw columns checked for cast failures, each with its typed counterpart.
CAST_CHECKED_COLUMNS = {
    "requested_amount": "requested_amount",
    "approved_amount": "approved_amount",
    "term_months": "term_months",
    "credit_score": "credit_score",
    "processing_time_sec": "processing_time_sec",
    "employee_review_flag": "employee_review_flag",
    "event_time": "event_ts",
}


def cast_failure_entries(raw_and_typed: DataFrame) -> Column:
    """Array of (column_name, raw_value) for the checked columns whose text failed to type.

    Expects raw text in ``raw_<column>`` and typed values under their typed names.
    """
    entries = []
    for raw_name, typed_name in CAST_CHECKED_COLUMNS.items():
        raw_value = F.col(f"raw_{raw_name}")
        failed = raw_value.isNotNull() & ~is_blank(raw_value) & F.col(typed_name).isNull()
        entries.append(F.when(failed, F.struct(F.lit(raw_name).alias("column_name"), raw_value.alias("raw_value"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def with_raw_checked_columns(raw: DataFrame, typed_columns: dict[str, Column]) -> DataFrame:
    """Typed columns plus the raw text of every cast-checked column as ``raw_<column>``."""
    return raw.select(
        *[v.alias(k) for k, v in typed_columns.items()],
        *[F.col(c).alias(f"raw_{c}") for c in CAST_CHECKED_COLUMNS],
    )


def cast_failures(raw_and_typed: DataFrame) -> DataFrame:
    """One row per line and checked column whose text is present but did not type."""
    return raw_and_typed.select("application_id", F.explode(cast_failure_entries(raw_and_typed)).alias("f")).select(
        "application_id", "f.column_name", "f.raw_value"
    )


def quality_by_day(raw_and_typed: DataFrame) -> DataFrame:
    """Daily quality counters of the applications feed (NULL date for untimed lines)."""
    failed_line = F.size(cast_failure_entries(raw_and_typed)) > 0
    return raw_and_typed.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("lines_count"),
        F.count_if(F.col("application_id").isNull()).alias("null_application_id"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.count_if((F.col("requested_amount") < 0) | (F.col("approved_amount") < 0)).alias("negative_amount_lines"),
        F.count_if(score_out_of_range("credit_score")).alias("invalid_credit_score"),
        F.count_if(failed_line).alias("cast_failure_lines"),
    )
