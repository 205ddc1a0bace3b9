"""Who applies, and how that changes: returning customers, credit scores over time, applications sent again."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendlake.functions.rules import MAX_VALID_SCORE, MIN_VALID_SCORE, rounded_percent
from lendlake.operators.people import DAY_SECONDS

SCORE_BAND_POINTS = 50
# Stands for a share of 0, whose logarithm has no value.
LEAST_SHARE = 0.0001

# Fields that an application keeps when it is sent again, and sets of them of which one is expected to be untouched.
LINKAGE_FIELDS = ["requested_amount", "term_months", "credit_score", "product_type", "region_code", "channel"]
LINKAGE_BLOCKS = [
    ["requested_amount", "credit_score", "term_months"],
    ["requested_amount", "credit_score", "product_type", "region_code"],
    ["requested_amount", "term_months", "product_type", "region_code", "channel"],
]
# Share of resubmissions in which a field stays the same.
KEPT_SHARE = 0.95


def _week(ts: str) -> Column:
    """Monday of the week."""
    return F.to_date(F.date_trunc("week", F.col(ts)))


def weekly_cohorts(typed: DataFrame) -> DataFrame:
    """Of the customers who first applied in a week, how many applied in each week from then on.

    Lines are first reduced to one per customer and week, so a busy customer
    weighs no more than any other.
    """
    weeks = typed.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull()).select("customer_id", _week("event_ts").alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("customer_id"))
    active = (
        weeks.withColumn("cohort_week", cohort)
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return active.select(
        "cohort_week", "weeks_later", size.alias("cohort_size"), "active_customers"
    ).withColumn("active_rate_percent", rounded_percent("active_customers", "cohort_size"))


def score_population_shift(typed: DataFrame) -> DataFrame:
    """Population stability index of credit scores per product and week, against the product's first week."""
    bands = range(MIN_VALID_SCORE // SCORE_BAND_POINTS, MAX_VALID_SCORE // SCORE_BAND_POINTS + 1)
    band = F.floor(F.col("credit_score") / SCORE_BAND_POINTS)
    weeks = (
        typed.where(F.col("event_ts").isNotNull() & F.col("credit_score").between(MIN_VALID_SCORE, MAX_VALID_SCORE))
        .groupBy("product_type", _week("event_ts").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("scores_count"), F.array(*(F.count_if(band == number) for number in bands)).alias("counts"))
    )

    def share(count: Column) -> Column:
        return F.when(count == 0, F.lit(LEAST_SHARE)).otherwise(count / F.col("scores_count"))

    shares = weeks.select("product_type", "week_start", "scores_count", F.transform("counts", share).alias("shares"))
    per_product = Window.partitionBy("product_type").orderBy("week_start")
    compared = shares.withColumns({"baseline": F.first("shares").over(per_product), "week_no": F.row_number().over(per_product)})
    shifts = F.zip_with("shares", "baseline", lambda p, q: (p - q) * F.log(p / q))
    index = F.aggregate(shifts, F.lit(0.0), lambda total, shift: total + shift)
    return compared.where("week_no > 1").select("product_type", "week_start", "scores_count", index.alias("stability_index"))


def agreement_weights(lines: DataFrame) -> dict[str, tuple[float, float]]:
    """Bits of evidence when two lines agree, or disagree, in each linkage field.

    A field tells more the less often two lines agree in it by chance, which is
    counted over all lines.
    """
    values = F.array(*(F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias("value")) for name in LINKAGE_FIELDS))
    counts = lines.select(F.inline(values)).where("value IS NOT NULL").groupBy("field", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    by_chance = counts.groupBy("field").agg((F.sum(F.col("n") * F.col("n")) / F.pow(F.sum("n"), F.lit(2))).alias("share"))
    shares = {row["field"]: min(row["share"], KEPT_SHARE) for row in by_chance.collect()}
    return {name: (math.log2(KEPT_SHARE / share), math.log2((1 - KEPT_SHARE) / (1 - share))) for name, share in shares.items()}


def resubmitted_applications(typed: DataFrame, within_days: int = 14, least_weight: float = 20.0) -> DataFrame:
    """Applications that were probably sent before under another customer id, with the earlier one and the evidence in bits.

    Lines meet if they agree in all fields of one of :data:`LINKAGE_BLOCKS`.
    Each is compared with the latest one before it from another customer, so the
    number of pairs grows with the lines, however many share a block. Fields that
    are missing on either side say nothing.
    """
    lines = typed.where("customer_id IS NOT NULL AND event_ts IS NOT NULL").select("application_id", "customer_id", "event_ts", *LINKAGE_FIELDS).distinct()
    weights = agreement_weights(lines)
    line = F.struct(*lines.columns)
    blocks = F.array(*(F.when(_all_present(fields), F.xxhash64(F.lit(at), *fields)) for at, fields in enumerate(LINKAGE_BLOCKS)))
    blocked = lines.select(line.alias("line"), F.explode(F.array_compact(blocks)).alias("block"))
    in_order = Window.partitionBy("block").orderBy("line.event_ts", "line.customer_id", "line.application_id")
    before = F.lag("line").over(in_order)
    turned = blocked.withColumn("before", before).withColumn("before", F.when(F.col("before.customer_id") != F.col("line.customer_id"), F.col("before")))
    pairs = turned.withColumn("earlier", F.last("before", ignorenulls=True).over(in_order)).select("line", "earlier").distinct()

    def evidence(name: str) -> Column:
        agree, disagree = weights[name]
        same = F.col(f"line.{name}") == F.col(f"earlier.{name}")
        return F.when(same, agree).when(~same, disagree).otherwise(0.0)

    weight = sum((evidence(name) for name in weights), F.lit(0.0))
    passed = F.unix_seconds("line.event_ts") - F.unix_seconds("earlier.event_ts")
    return (
        pairs.where(F.col("earlier").isNotNull() & (passed <= within_days * DAY_SECONDS))
        .select(
            "line.application_id",
            "line.customer_id",
            "line.event_ts",
            F.col("earlier.application_id").alias("earlier_application_id"),
            F.col("earlier.customer_id").alias("earlier_customer_id"),
            F.col("earlier.event_ts").alias("earlier_event_ts"),
            F.round(weight, 3).alias("evidence_bits"),
        )
        .where(F.col("evidence_bits") >= least_weight)
    )


def _all_present(fields: list[str]) -> Column:
    present = F.lit(True)
    for name in fields:
        present = present & F.col(name).isNotNull()
    return present
