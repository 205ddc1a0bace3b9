"""Near-duplicate vectors by cosine, with cross-polytope hashing after fast Hadamard rotations.

A hash rotates a unit vector by random signs and Hadamard transforms, three
times over, and takes the axis it then lies closest to, with its sign. Every
table joins :data:`HASHES` hashes into a bucket and also looks into the next
likely buckets, where the runner-up axis of one hash replaces the best. Vectors
that meet in a bucket are candidates, and each candidate pair is checked by its
exact cosine in double precision.

A bucket is compared block by block, so no task holds more than two blocks, and
hands on only a spanning forest of its links. Direct links are then counted
within each component, again in pairs of blocks; vectors of different
components have no link that the tables found.

Odd input: vectors that are null, empty, zero or hold null or non-finite
components link with nothing; vectors of another length than their partner do
not link with it; an empty table gives an empty result; repeated vectors and
extra columns are fine. Ids are unique integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.components import connected_components, written
from lendlake.session import run_dir

TABLES = 12
HASHES = 2
PROBES = 3
BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of every row; the row length is a power of two."""
    span = 1
    while span < x.shape[1]:
        halves = x.reshape(len(x), -1, 2, span)
        x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2).reshape(len(x), -1)
        span *= 2
    return x / np.sqrt(x.shape[1])


def buckets_of(unit: np.ndarray) -> np.ndarray:
    """Bucket numbers of unit vectors, one row each: for every table the likeliest bucket and its probes."""
    size = 1 << max(0, unit.shape[1] - 1).bit_length()
    padded = np.zeros((len(unit), size))
    padded[:, : unit.shape[1]] = unit
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (TABLES, HASHES, 3, size))
    found = []
    for table in range(TABLES):
        best, gaps = [], []
        for turn in signs[table]:
            x = padded
            for flips in turn:
                x = hadamard(x * flips)
            top = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2]
            values = np.take_along_axis(x, top, 1)
            best.append(2 * top + (values < 0))
            gaps.append(np.abs(values[:, 0]) - np.abs(values[:, 1]) if size > 1 else np.full(len(x), np.inf))
        order = np.argsort(np.stack(gaps, 1), axis=1, kind="stable")
        for probe in range(min(PROBES, HASHES + 1)):
            code = np.full(len(unit), table, np.int64)
            for at in range(HASHES):
                second = (order[:, probe - 1] == at if probe else np.zeros(len(unit), bool)).astype(np.int64)
                second = np.minimum(second, best[at].shape[1] - 1)
                code = code * (2 * size) + np.take_along_axis(best[at], second[:, None], 1)[:, 0]
            found.append(code * 1024 + unit.shape[1] % 1024)
    return np.stack(found, 1)


def _units(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places and double-precision unit vectors of the usable rows."""
    places, units = [], []
    for at, values in enumerate(column.to_pylist()):
        if values and None not in values:
            x = np.array(values, np.float64)
            largest = np.abs(x).max()
            if np.isfinite(largest) and largest > 0:
                places.append(at)
                units.append(x / largest / np.linalg.norm(x / largest))
    return np.array(places, np.int64), units


def _matrix(table: pa.Table) -> np.ndarray:
    return np.array(table.column("unit").to_pylist(), np.float64)


def _block_pairs(rows: DataFrame, group: str) -> DataFrame:
    """Every block of a group with itself and each other block, as (group, low, high, side, vec_id, unit).

    Rows are dealt to blocks of :data:`BLOCK` by their place in the group.
    """
    placed = rows.withColumn("block", F.floor((F.row_number().over(Window.partitionBy(group).orderBy("vec_id")) - 1) / BLOCK))
    blocks = placed.groupBy(group).agg(F.max("block").alias("last"), F.count("*").alias("rows")).where("rows > 1")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last")))
    return (
        placed.join(blocks, group)
        .select(group, "vec_id", "block", other.alias("other"))
        .select(group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec_id")
    )


def similar_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.95
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: one vector of each component, that with the smallest id, is kept."""
    folder = run_dir(vectors.sparkSession, "embedding-dedup")
    source = vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").alias("embedding"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, units = _units(batch.column(1))
            codes: list = [None] * len(units)
            for size in {len(unit) for unit in units}:
                own = [at for at, unit in enumerate(units) if len(unit) == size]
                for at, row in zip(own, buckets_of(np.array([units[at] for at in own])), strict=True):
                    codes[at] = row
            columns = [batch.column(0).take(pa.array(places)), pa.array(units, pa.list_(pa.float64())), pa.array(codes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "unit", "buckets"])

    usable = written(source.mapInArrow(hashed, "vec_id long, unit array<double>, buckets array<long>"), folder, "units")
    units = usable.select("vec_id", "unit")

    def forest(table: pa.Table) -> pa.Table:
        ids, x = table.column("vec_id").to_numpy(), _matrix(table)
        near = x @ x.T >= least_cosine
        label, links = np.full(len(x), -1), []
        for root in range(len(x)):
            if label[root] < 0:
                label[root], front = root, [root]
                while front:
                    at = front.pop()
                    new = np.flatnonzero(near[at] & (label < 0))
                    label[new] = root
                    links += [(ids[at], ids[to]) for to in new]
                    front += new.tolist()
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    members = usable.select("vec_id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    pairs = _block_pairs(members, "bucket").select("bucket", "low", "high", "vec_id").distinct()
    links = pairs.join(units, "vec_id").groupBy("bucket", "low", "high").applyInArrow(forest, "a long, b long")
    labels = written(connected_components(links, folder), folder, "labels")

    def counted(table: pa.Table) -> pa.Table:
        ids, x, blocks = table.column("vec_id").to_numpy(), _matrix(table), table.column("block").to_numpy()
        near = x @ x.T >= least_cosine
        np.fill_diagonal(near, False)
        if blocks.min() != blocks.max():
            near &= blocks[:, None] != blocks[None, :]
        return pa.table({"vec_id": pa.array(ids), "links": pa.array(near.sum(1), pa.int64())})

    together = _block_pairs(labels.select(F.col("node").alias("vec_id"), "component"), "component").distinct()
    counts = together.join(units, "vec_id").groupBy("component", "low", "high").applyInArrow(counted, "vec_id long, links long")
    totals = counts.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = source.select("vec_id").join(totals, "vec_id", "left").join(labels.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return found.select(
        "vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
