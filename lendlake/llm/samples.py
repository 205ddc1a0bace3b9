"""Bounded samples that represent a whole table and do not depend on how it is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def hashed_sample(frame: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The ``most`` rows with the smallest hash of their ``keys``, in that order; all rows of a smaller table.

    A first pass counts the rows per range of hashes, so that only those of the
    lowest ranges are sorted.
    """
    draw = F.xxhash64(*(F.col(f"`{key}`") for key in keys))
    part = F.shiftright(draw, 48)
    last, total = None, 0
    for last, count in sorted(map(tuple, frame.groupBy(part.alias("part")).agg(F.count(F.lit(1))).collect())):
        total += count
        if total >= most:
            break
    return frame.where(part <= F.lit(last)).orderBy(draw).limit(most) if total else frame.limit(0)


def hashed_sample_per_group(frame: DataFrame, keys: list[str], group: str, most: int) -> DataFrame:
    """Of each ``group``, the ``most`` rows with the smallest hash of their ``keys``, in that order.

    A first pass counts the rows per group and range of hashes, and finds the
    lowest ranges that hold enough: no more of them than the sample has rows, so
    they are sent to all tasks. Only rows of these ranges are moved and sorted.
    """
    draw = F.xxhash64(*(F.col(f"`{key}`") for key in keys))
    drawn = frame.withColumns({"draw": draw, "part": F.shiftright(draw, 48)})
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = drawn.groupBy(group, "part").agg(F.count(F.lit(1)).alias("rows"))
    needed = counts.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).where(F.col("before") < most)
    low = drawn.join(F.broadcast(needed.select(group, "part")), [group, "part"])
    place = F.row_number().over(Window.partitionBy(group).orderBy("draw"))
    return low.withColumn("place", place).where(F.col("place") <= most).orderBy(group, "place").select(*frame.columns)
