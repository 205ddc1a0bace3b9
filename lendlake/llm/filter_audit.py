"""What each filter of a chain removes in every order the filters can be applied in.

A document carries a mask with one bit per filter that it fails. Applying filters
one by one walks through a lattice: its states are the sets of filters applied so
far, its edges add one filter. What an edge removes depends on its state alone,
not on the order that led there, so each edge is counted once. Counting the
paths that reach a state (forward) and those that leave the next one (backward)
gives the number of orders that pass an edge. Weighted by it, an edge's removals
add up to the Shapley value of its filter; read along a path, the same edges
give the steps of one order.

The lattice depends on the number of filters only; documents enter it as counts
per part and mask.

Odd input of :func:`text_failures`: null texts are empty and a null part is an
empty string; rows that repeat an id count each, and are no copies of each other;
a document without an id is never a copy; labels that repeat an id count once, as
failing or good if any of them is; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendlake.llm.components import written
from lendlake.llm.text import byte_texts
from lendlake.session import run_dir

#: Failure conditions of :func:`text_failures`, in the order of their bits.
TEXT_FILTERS = {
    "A": "under 50 words",
    "B": "under 65 % distinct words",
    "C": "over 5 % capital letters",
    "D": "holds one of #$%&*|",
    "E": "equals the text of a smaller id",
}
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
# Bytes of a character in UTF-8 after its first one.
CONTINUATIONS = bytes(range(0x80, 0xC0))


def text_mask(text: bytes) -> int:
    """Bits of the conditions A to D that a text fails; words are parted by ASCII white space."""
    words = text.split()
    code_points = len(text.translate(None, CONTINUATIONS))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * capitals > 5 * code_points,
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(fails << bit for bit, fails in enumerate(failed))


def text_failures(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """``(part, mask, good, toxic, documents)``: how many documents of each part fail which filters of :data:`TEXT_FILTERS`.

    Copies are found by a digest of the text. The first document of each digest
    is joined back by digest and id together, so a text with very many copies
    never meets in one task.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_texts(batch.column(2))
            masks = pa.array([text_mask(text) for text in texts], pa.int32())
            digests = pa.array([blake2b(text, digest_size=16).digest() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), masks, digests], ["doc_id", "part", "mask", "digest"])

    chosen = docs.select("doc_id", F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"), "text")
    kind = chosen.schema["doc_id"].dataType.simpleString()
    profiles = chosen.mapInArrow(run, f"doc_id {kind}, part string, mask int, digest binary")
    profiles = written(profiles, run_dir(docs.sparkSession, "filter-audit"), "profiles")
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    firsts = profiles.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    is_copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    copy_bit = F.when(is_copy, 1 << list(TEXT_FILTERS).index("E")).otherwise(0)
    return (
        profiles.join(firsts, ["doc_id", "digest"], "left")
        .join(known, "doc_id", "left")
        .groupBy(
            "part",
            (F.col("mask") + copy_bit).alias("mask"),
            F.coalesce("good", F.lit(0)).alias("good"),
            F.coalesce("toxic", F.lit(0)).alias("toxic"),
        )
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def lattice_edges(count: int) -> list[tuple[int, int, int]]:
    """``(state, filter, orders)`` of every edge of the lattice of ``count`` filters."""
    states = range(1 << count)
    forward, backward = [0] * len(states), [0] * len(states)
    forward[0] = backward[-1] = 1
    for state in states:
        for added in range(count):
            if not state >> added & 1:
                forward[state | 1 << added] += forward[state]
    for state in reversed(states):
        for added in range(count):
            if not state >> added & 1:
                backward[state] += backward[state | 1 << added]
    free = [(state, added) for state in states for added in range(count) if not state >> added & 1]
    return [(state, added, forward[state] * backward[state | 1 << added]) for state, added in free]


def order_steps(filters: Sequence[str]) -> list[tuple[str, int, int, int]]:
    """``(filter_order, step, state, filter)``: the edges along every path of the lattice."""
    steps = []
    for order in permutations(range(len(filters))):
        state = 0
        for step, added in enumerate(order, 1):
            steps.append(("".join(filters[at] for at in order), step, state, added))
            state |= 1 << added
    return steps


def audit_orders(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step, from counts per ``(part, mask, good, toxic)``.

    ``filters`` names the bits of the masks. Counts are of documents: ``kept``
    after the step, ``removed`` by it, ``redundant`` (fail its filter but went
    earlier), ``unique_fails`` (fail its filter only), ``good_lost`` and
    ``toxic_lost`` (removed and labelled so). ``shapley`` is what the filter
    removes in all orders together.
    """
    names = ["state", "added", "orders"]
    edges = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(names, edge, strict=True))) for edge in lattice_edges(len(filters))))
    fails = F.expr("(mask & shiftleft(1, added)) != 0")
    went = F.expr("(mask & state) != 0")

    def documents(when: F.Column) -> F.Column:
        return F.sum(F.when(when, F.col("documents")).otherwise(0))

    counted = (
        failures.select("*", F.inline(edges))
        .groupBy("part", *names)
        .agg(
            documents(~went & ~fails).alias("kept"),
            documents(~went & fails).alias("removed"),
            documents(went & fails).alias("redundant"),
            documents(F.expr("mask = shiftleft(1, added)")).alias("unique_fails"),
            documents(~went & fails & (F.col("good") == 1)).alias("good_lost"),
            documents(~went & fails & (F.col("toxic") == 1)).alias("toxic_lost"),
        )
    )
    shapley = F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "added"))
    steps = F.broadcast(failures.sparkSession.createDataFrame(order_steps(filters), "filter_order string, step int, state int, added int"))
    measures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return counted.withColumn("shapley", shapley).join(steps, ["state", "added"]).select("part", "filter_order", "step", *measures)
