"""Call-center charts kept as stored totals, so that a change of few calls needs no recount of all.

A total holds the calls of a chart's group, the sum of their durations and the
number of those with one. Totals can be added: calls that left a group count
with weight -1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.calls import DASHBOARD_CHARTS

GROUP = ["chart", "dim1", "dim2"]
TOTALS = ["calls_count", "duration_sum", "duration_count"]


def chart_totals(calls: DataFrame, weight: int = 1) -> DataFrame:
    """Totals of every chart's groups over keyed calls, each call counted ``weight`` times."""

    def value(column: str | None) -> Column:
        return F.col(column) if column else F.lit(None).cast("string")

    groups = [
        F.struct(F.lit(chart).alias("chart"), value(first).alias("dim1"), value(second).alias("dim2"))
        for chart, (first, second) in DASHBOARD_CHARTS.items()
    ]
    return (
        calls.select("duration_sec", F.inline(F.array(*groups)))
        .groupBy(*GROUP)
        .agg(
            (F.count(F.lit(1)) * weight).alias("calls_count"),
            (F.coalesce(F.sum("duration_sec"), F.lit(0)) * weight).alias("duration_sum"),
            (F.count("duration_sec") * weight).alias("duration_count"),
        )
    )


def added_totals(*totals: DataFrame) -> DataFrame:
    """Sum of totals; groups without calls are left out, except that of all calls, which always has a row."""
    spark = totals[0].sparkSession
    none = [F.lit(0).cast("bigint").alias(name) for name in TOTALS]
    every = spark.range(1).select(F.lit("total").alias("chart"), *(F.lit(None).cast("string").alias(name) for name in GROUP[1:]), *none)
    for part in totals:
        every = every.unionByName(part)
    summed = every.groupBy(*GROUP).agg(*(F.sum(name).alias(name) for name in TOTALS))
    return summed.where((F.col("calls_count") != 0) | (F.col("chart") == "total"))


def chart_rows(totals: DataFrame) -> DataFrame:
    """The stacked dashboard rows that the totals stand for."""
    has_mean = (F.col("chart") == "duration_by_region_campaign") & (F.col("duration_count") > 0)
    mean = F.when(has_mean, F.col("duration_sum").cast("double") / F.col("duration_count"))
    return totals.select(*GROUP, "calls_count", mean.alias("avg_duration_sec"))
