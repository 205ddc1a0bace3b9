"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def written(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """``frame`` stored as a new table under ``folder`` and read back, which cuts its lineage."""
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node in ``links`` (a, b); the component is its smallest node.

    Each step ties the neighbours of a node to the smallest among them, first
    the larger neighbours, then the smaller ones, until every component is a
    star around its smallest node; the number of steps grows with the
    logarithm of the size. A node with very many links is only ever a key of a
    partial aggregation or of a join that can be split.
    """

    def smallest(directed: DataFrame) -> DataFrame:
        return directed.groupBy("a").agg(F.min("b").alias("least"))

    def stored(edges: DataFrame) -> tuple[DataFrame, dict]:
        """The distinct edges as a table, and their number and joint hash, counted while they are written."""
        seen = Observation()
        table = written(edges.observe(seen, F.count("*").alias("edges"), F.bit_xor(F.xxhash64("a", "b")).alias("hash")), folder, "links")
        return table, seen.get

    edges, state = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = smallest(both).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(smallest(large), "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = large.groupBy("a").agg(F.min("b").alias("b")).unionByName(small).distinct()
        before = state
        edges, state = stored(tied)
        if state == before:
            break
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
