"""Exact Jaccard join of documents on their word n-grams, by PartEnum signatures.

A document's set holds the distinct runs of ``words`` words, with A-Z in lower
case; words are parted by space, tab, line feed, vertical tab, form feed and
carriage return. A shorter document has its whole word sequence as its only
element. Two documents link when their sets share at least ``percent`` % of
their union.

Signatures: sets that similar differ in at most ``k`` elements, where ``k``
depends on their sizes. The domain of elements is cut into groups of three parts,
in number fit for a band of sizes. Every pair of parts of a group is a signature,
and it takes two differing elements to change all three of a group, so among
more than ``k / 2`` groups similar sets share one. Signatures with few elements
are left out, since documents that have no more than a passage in common would
share them; a group then changes with one differing element, or says nothing, and
a set uses as many groups more as it needs for ``k + 1`` of these changes. A set
whose groups don't suffice gives all it has, and is cut anew by other hashes. No
pair is missed. Sets near the upper end of a band also give the signatures of the
next band.

Equal sets count as one node from the start. Nodes that share a signature are
candidates; they are compared with growing distance in the order of their
bucket, and only while they lie in different components. So a group of
thousands of near copies is tied together by a few comparisons each, while
nodes that stay apart are all compared.

Elements, sets and signatures are 64-bit hashes. Odd input: documents without
words have an empty set and link with nothing; an empty table gives an empty
result; texts of any length, repeated rows and extra columns are fine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.components import connected_components, written
from lendlake.llm.text import byte_texts
from lendlake.session import run_dir

PARTS = 3
# Groups there are for each that a set needs if all its signatures tell enough.
SPARE_GROUPS = 1.2
ATTEMPTS = 8
BAND_RATIO = 1.5
SKETCH_BITS = 512
# Documents whose sets a task holds at once.
SLICE_ROWS = 500
# A step compares nodes up to the largest of these distances that makes no more
# than so many pairs for each row of the buckets; the last exceeds any bucket.
REACHES = [2 * 8**step for step in range(15)]
PAIRS_PER_ROW = 64
# Places of a bucket that one join key holds, at least while the distances are smaller.
BLOCK_PLACES = 1024
_BASE = pow(0x9E3779B97F4A7C15, 1, 1 << 64)
_UNBASE = pow(_BASE, -1, 1 << 64)
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class Shingler:
    """Sorted distinct hashes of the word n-grams of texts."""

    def __init__(self, words: int):
        self.factors = mix(np.arange(1001, 1001 + words, dtype=np.uint64)) | np.uint64(1)
        self.powers = self.unpowers = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size >= len(self.powers):
            steps = np.full(2 * size, _BASE, np.uint64), np.full(2 * size, _UNBASE, np.uint64)
            for step in steps:
                step[0] = 1
            self.powers, self.unpowers = (np.multiply.accumulate(step) for step in steps)

    def __call__(self, text: bytes) -> np.ndarray:
        letters = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
        self._grow(len(letters))
        edges = np.flatnonzero(np.diff(_IS_BREAK[letters]))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        if not len(starts):
            return np.zeros(0, np.uint64)
        sums = np.cumsum(_BYTES[letters] * self.powers[: len(letters)], dtype=np.uint64)
        words = mix((sums[ends - 1] - sums[starts - 1]) * self.unpowers[starts])
        runs = max(1, len(words) - len(self.factors) + 1)
        total = np.zeros(runs, np.uint64)
        for at, factor in enumerate(self.factors[: len(words)]):
            total += words[at : at + runs] * factor
        return np.unique(mix(total))


def set_hash(elements: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(mix(mix(elements + np.uint64(7)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def band_tops(largest: int) -> list[int]:
    """Largest set sizes of the bands, up to the one that holds ``largest``."""
    tops = [4]
    while tops[-1] < largest:
        tops.append(int(tops[-1] * BAND_RATIO))
    return tops


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set, as signed 64-bit values; none if only equal sets can link with it."""
    size, largest = len(elements), len(elements) * 100 // percent
    tops = band_tops(largest)
    found = [np.zeros(0, np.uint64)]
    for band in range(int(np.searchsorted(tops, size)), len(tops)):
        differing = (size + min(tops[band], largest)) * (100 - percent) // (100 + percent)
        groups = int((tops[band] * (100 - percent) // (100 + percent) + 1) * SPARE_GROUPS) + 1
        for attempt in range(ATTEMPTS * bool(differing)):
            held = np.sort(mix(elements + np.uint64(attempt))) if attempt else elements
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(held + np.uint64(11)), dtype=np.uint64)])
            parts = (held >> np.uint64(32)) * np.uint64(PARTS * groups) >> np.uint64(32)
            edges = np.searchsorted(parts, np.arange(PARTS * groups + 1, dtype=np.uint64))
            counts = np.diff(edges).reshape(groups, PARTS)
            hashes = np.diff(sums[edges]).reshape(groups, PARTS)
            counts = counts.sum(1, keepdims=True) - counts
            hashes = hashes.sum(1, keepdims=True, dtype=np.uint64) - hashes
            first = (band * ATTEMPTS + attempt) << 40
            hashes = mix(hashes + mix(np.arange(first, first + PARTS * groups, dtype=np.uint64).reshape(groups, PARTS)))
            telling = counts >= max(1, max(2, tops[band] // (3 * groups)) - attempt // 2)
            # Differing elements it takes to change every telling signature of a group.
            needed = np.minimum(telling.sum(1), 1) + telling.all(1)
            enough = np.flatnonzero(np.cumsum(needed) > differing)
            if len(enough):
                used = enough[0] + 1
                found.append(hashes[:used][telling[:used]])
                break
            found.append(hashes[telling] if attempt < ATTEMPTS - 1 else hashes.ravel())
    return np.concatenate(found).view(np.int64)


def sketch(elements: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Parity of the elements in each of ``bits`` cells: two sets differ in at least as many elements as their sketches in bits."""
    cells = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def fine_sketch(elements: np.ndarray) -> np.ndarray:
    """A sketch with a cell for each element at least, in number a power of two."""
    return sketch(elements, max(SKETCH_BITS, 1 << (len(elements) - 1).bit_length()))


class NgramJoin:
    """One join of a table of documents with itself; intermediate tables lie in a run folder."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, words: int, percent: int):
        self.docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
        self.kind = self.docs.schema["doc_id"].dataType.simpleString()
        self.words, self.percent = words, percent
        self.folder = run_dir(docs.sparkSession, "ngram-join")

    def profiles(self) -> DataFrame:
        """``(doc_id, node, size)``: the hash and size of every document's set."""
        words = self.words

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shingles = Shingler(words)
            for batch in batches:
                sets = [shingles(text) for text in byte_texts(batch.column(1))]
                nodes, sizes = pa.array([set_hash(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), nodes, sizes], ["doc_id", "node", "size"])

        return written(self.docs.mapInArrow(run, f"doc_id {self.kind}, node long, size long"), self.folder, "profiles")

    def buckets(self) -> DataFrame:
        """``(signature, node, place)`` of signatures that several nodes share; places count from 1."""
        words, percent = self.words, self.percent

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shingles, seen = Shingler(words), set()
            for batch in batches:
                for start in range(0, batch.num_rows, SLICE_ROWS):
                    found, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                    for text in byte_texts(batch.column(1).slice(start, SLICE_ROWS)):
                        elements = shingles(text)
                        node = set_hash(elements)
                        if node not in seen:
                            seen.add(node)
                            found.append(signatures(elements, percent))
                            nodes.append(np.full(len(found[-1]), node))
                    columns = [pa.array(np.concatenate(found)), pa.array(np.concatenate(nodes))]
                    yield pa.RecordBatch.from_arrays(columns, ["signature", "node"])

        rows = self.docs.mapInArrow(run, "signature long, node long")
        bucket = Window.partitionBy("signature")
        shared = rows.withColumns({"low": F.min("node").over(bucket), "high": F.max("node").over(bucket)}).where("low != high")
        place = F.row_number().over(bucket.orderBy("node"))
        return written(shared.select("signature", "node").distinct().withColumn("place", place), self.folder, "buckets")

    def members(self, nodes: DataFrame, profiles: DataFrame) -> DataFrame:
        """``(node, size, sketch, fine, elements)`` of the given nodes, from one document each."""
        words = self.words

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shingles = Shingler(words)
            for batch in batches:
                for start in range(0, batch.num_rows, SLICE_ROWS):
                    sets = [shingles(text) for text in byte_texts(batch.column(0).slice(start, SLICE_ROWS))]
                    columns = [
                        pa.array([set_hash(x) for x in sets], pa.int64()),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array([sketch(x) for x in sets], pa.list_(pa.int64())),
                        pa.array([fine_sketch(x) for x in sets], pa.list_(pa.int64())),
                        pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "size", "sketch", "fine", "elements"])

        holders = profiles.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        texts = self.docs.join(holders.select("doc_id"), "doc_id", "left_semi").select("text")
        schema = "node long, size long, sketch array<long>, fine array<long>, elements array<long>"
        return written(texts.mapInArrow(run, schema), self.folder, "members")

    def _may_link(self) -> F.Column:
        """Whether sizes and sketches of sides a and b allow a link; false only where there is none."""
        both = F.col("size_a") + F.col("size_b")
        apart = sum(F.bit_count(F.col("sketch_a")[at].bitwiseXOR(F.col("sketch_b")[at])) for at in range(SKETCH_BITS // 64))
        sizes = 100 * F.least("size_a", "size_b") >= self.percent * F.greatest("size_a", "size_b")
        return sizes & ((100 + self.percent) * apart <= (100 - self.percent) * both)

    def _finely_near(self, pairs: DataFrame, members: DataFrame) -> DataFrame:
        """The pairs whose fine sketches allow a link. A sketch of twice the cells is folded to the other's number of them."""
        sides = [_side(members, name, "node", "size", "fine").withColumnRenamed(f"node_{name}", name) for name in "ab"]
        cells = F.least(F.size("fine_a"), F.size("fine_b"))

        def folded(name: str) -> F.Column:
            halves = F.slice(name, 1, cells), F.slice(name, cells + 1, cells)
            return F.when(F.size(name) == cells, F.col(name)).otherwise(F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y)))

        bits = F.zip_with(folded("fine_a"), folded("fine_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        apart = F.aggregate(bits, F.lit(0), lambda total, count: total + count)
        near = (100 + self.percent) * apart <= (100 - self.percent) * (F.col("size_a") + F.col("size_b"))
        comparable = F.greatest(F.size("fine_a"), F.size("fine_b")) <= 2 * cells
        found = pairs.join(sides[0], "a").join(sides[1], "b").where(~comparable | near).select("a", "b")
        return written(found, self.folder, "near")

    def linked(self, pairs: DataFrame, members: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are similar enough."""
        pairs = self._finely_near(pairs, members)
        needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        members = members.join(needed, "node", "left_semi")
        sets = [_side(members, name, "node", "size", "elements").withColumnRenamed(f"node_{name}", name) for name in "ab"]
        shared = F.size(F.array_intersect("elements_a", "elements_b"))
        similar = (100 + self.percent) * shared >= self.percent * (F.col("size_a") + F.col("size_b"))
        return pairs.join(sets[0], "a").join(sets[1], "b").where(similar).select("a", "b")

    def node_components(self, profiles: DataFrame) -> DataFrame:
        """``(node, component)`` of the nodes that link with others."""
        buckets = self.buckets()
        members = self.members(buckets.select("node").distinct(), profiles)
        pairs = written(self._first_pairs(buckets, members), self.folder, "pairs")
        allowed = PAIRS_PER_ROW * buckets.count()
        tested, labels, reach, widest = pairs, None, 1, 1
        while True:
            found = written(self.linked(pairs, members), self.folder, "found")
            if not found.isEmpty():
                labels = written(self._joined_components(labels, found), self.folder, "labels")
            if reach > widest:
                break
            buckets = self._unsettled(buckets, members, labels, reach)
            until, widest = self._next_reach(buckets, reach, allowed)
            if not widest:
                break
            pairs = self._pairs_within(buckets, reach, until).join(tested, ["a", "b"], "left_anti")
            pairs = written(pairs, self.folder, "pairs")
            tested, reach = tested.unionByName(pairs), until
        return labels if labels is not None else profiles.select("node", F.col("node").alias("component")).limit(0)

    def _joined_components(self, labels: DataFrame | None, links: DataFrame) -> DataFrame:
        """The labels after new links, which are followed between whole components."""
        if labels is None:
            return connected_components(links, self.folder)
        for side in "ab":
            own = labels.select(F.col("node").alias(side), F.col("component").alias("known"))
            links = links.join(own, side, "left").withColumn(side, F.coalesce("known", side)).drop("known")
        joined = connected_components(links, self.folder)
        moved = joined.select(F.col("node").alias("component"), F.col("component").alias("to"))
        settled = labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        return settled.unionByName(joined).distinct()

    def _first_pairs(self, buckets: DataFrame, members: DataFrame) -> DataFrame:
        """Every node with the smallest node that is first in one of its buckets."""
        first = buckets.where("place = 1").select("signature", F.col("node").alias("a"))
        others = buckets.where("place > 1").join(first, "signature")
        pairs = others.groupBy(F.col("node").alias("node_b")).agg(F.min("a").alias("node_a"))
        sides = [_side(members, name, "node", "size", "sketch") for name in "ab"]
        near = pairs.join(sides[0], "node_a").join(sides[1], "node_b").where(self._may_link())
        return near.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))

    def _next_reach(self, buckets: DataFrame, reach: int, allowed: int) -> tuple[int, int]:
        """The distance up to which to compare next, neighbours first, and the size of the largest unsettled bucket, 0 if there is none."""
        later = [until for until in REACHES if until > reach]
        outside = F.when(F.col("component") != F.col("low"), F.col("last"))
        pairs = [F.sum(F.when(outside.isNotNull(), F.least(F.lit(2 * until), outside))).alias(str(until)) for until in later]
        counts = buckets.agg(F.max("last").alias("widest"), *pairs).first()
        fitting = [until for until in later if reach > 1 and (counts[str(until)] or 0) <= allowed]
        return (fitting or later)[-1 if fitting else 0], counts["widest"] or 0

    def _pairs_within(self, buckets: DataFrame, reach: int, until: int) -> DataFrame:
        """Pairs of different components that lie ``reach`` to ``until - 1`` places apart in a bucket and may link.

        One side of each is outside the bucket's first component, to which most nodes of a large group belong.
        """
        span = min(until, max(reach, BLOCK_PLACES))
        block, width = F.floor(F.col("place") / span), -(-(until - 1) // span)
        around = F.sequence(F.greatest(F.lit(0).cast("long"), block - width), F.least(block + width, F.floor(F.col("last") / span)))
        columns = ("node", "place", "component", "low", "size", "sketch")
        left = _side(buckets.where("component != low"), "a", *columns, signature=F.col("signature"), block=F.explode(around))
        right = _side(buckets, "b", *columns, signature=F.col("signature"), block=block)
        near = F.abs(F.col("place_b") - F.col("place_a")).between(reach, until - 1) & (F.col("component_a") != F.col("component_b"))
        once = (F.col("component_b") == F.col("low_b")) | (F.col("place_a") < F.col("place_b"))
        both = (left["signature"] == right["signature"]) & (left["block"] == right["block"])
        pairs = left.join(right, both & near & once & self._may_link())
        return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()

    def _unsettled(self, buckets: DataFrame, members: DataFrame, labels: DataFrame | None, reach: int) -> DataFrame:
        """Rows of the buckets that hold several components and nodes at least ``reach`` places apart, with the last place."""
        rows = buckets.select("signature", "node", "place")
        if labels is None:
            rows = rows.withColumn("component", F.col("node"))
        else:
            rows = rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        spread = rows.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("place").alias("last"))
        open_buckets = spread.where((F.col("low") != F.col("high")) & (F.col("last") > reach)).select("signature", "low", "last")
        rows = rows.join(open_buckets, "signature").join(members.select("node", "size", "sketch"), "node")
        return written(rows, self.folder, "buckets")


def _side(frame: DataFrame, name: str, *columns: str, **more: F.Column) -> DataFrame:
    """One side of a join of a table with itself: its columns end in the side's name."""
    return frame.select(*(column.alias(key) for key, column in more.items()), *(F.col(c).alias(f"{c}_{name}") for c in columns))


def near_copy_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: set size, and the smallest document reachable by links."""
    join = NgramJoin(docs, id_col, text_col, words, percent)
    profiles = join.profiles()
    labels = join.node_components(profiles)
    firsts = profiles.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    labelled = firsts.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    nodes = written(labelled.join(smallest, "component").select("node", "component_id"), join.folder, "nodes")
    found = profiles.where("size > 0").join(nodes, "node").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    return found.unionByName(profiles.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id")))
