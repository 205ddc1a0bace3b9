"""Reversible removal of lines that many documents share.

A line's key is the line without surrounding white space (space, tab, line
feed, vertical tab, form feed, carriage return) and with A-Z in lower case.
Keys of at least 40 characters that at least 5 documents hold are common: all
their lines go, except in the document with the largest id that holds them.

:class:`LineIndex` keeps the state in a folder, so documents can be added and
taken away later: references (key, document), exact reference counts per key,
and one cuckoo filter per shard of keys with the common ones. Filters support
deletion, so a key that stops being common leaves its filter. When lines are
looked up, the filters settle nearly all of them on the spot; only hits are
joined with the exact counts, so false positives never drop a line. The shards
grow in number with the common lines. All filters together are sent to every
task while they are small; when they are not, the lines are dealt to the filters
by shard.

Odd input: a null or empty text is one empty line; an empty table gives an
empty result; repeated lines within a document, and in rows that repeat its id, count
once; texts of any length and documents with extra columns are fine.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.text import byte_texts, pack_rows, schema_of, unpack_rows
from lendlake.session import run_dir

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
# Common lines per filter, on average at most; there are LEAST_SHARDS filters or more.
SHARD_LINES = 50_000
LEAST_SHARDS = 64
# All filters together are sent to every task up to this size (about 30 million common lines).
MAX_FILTER_BYTES = 64 << 20
# The lines of one shard are dealt to so many tasks, since one line may hold a large share of them.
SHARD_TASKS = 16


def line_key(line: bytes) -> bytes | None:
    """The 16-byte hash of a line's key; None for keys under the least length."""
    from hashlib import blake2b

    key = line.strip().lower()
    size = len(key)
    if size < MIN_CHARACTERS or size < 4 * MIN_CHARACTERS and len(key.decode("utf-8", "replace")) < MIN_CHARACTERS:
        return None
    return blake2b(key, digest_size=16).digest()


class CuckooFilter:
    """Set of 16-byte hashes with deletion: 16-bit fingerprints in buckets of four, two buckets a key."""

    SLOTS = 4

    def __init__(self, keys: list[bytes], table: np.ndarray | None = None):
        if table is not None:
            self.table = table
            return
        buckets = 1 << max(0, int(np.ceil(np.log2(max(1, len(keys)) / (0.85 * self.SLOTS)))))
        while not self._fill(keys, buckets):
            buckets *= 2

    @classmethod
    def of_bytes(cls, cells: bytes) -> CuckooFilter:
        """The filter whose table is stored as ``cells``."""
        return cls([], np.frombuffer(cells, np.uint16).reshape(-1, cls.SLOTS))

    def _fill(self, keys: list[bytes], buckets: int) -> bool:
        self.table = np.zeros((buckets, self.SLOTS), np.uint16)
        return all(self.insert(key) for key in keys)

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = (int.from_bytes(key[:2], "little") % 65535) + 1
        first = int.from_bytes(key[2:10], "little") % len(self.table)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 % len(self.table))

    def insert(self, key: bytes) -> bool:
        """Adds a key; False when no room was found, after which the filter must be rebuilt."""
        mark, first, second = self._places(key)
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = second
        for step in range(200):
            slot = step % self.SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def delete(self, key: bytes) -> None:
        """Takes away a key that was inserted."""
        mark, first, second = self._places(key)
        for bucket in (first, second):
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return

    def __contains__(self, key: bytes) -> bool:
        mark, first, second = self._places(key)
        return mark in self.table[first] or mark in self.table[second]


def line_references(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(key, doc_id)``: one row for each long enough key that a document holds."""
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))

    def references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for at, text in enumerate(byte_texts(batch.column(1))):
                found = {line_key(line) for line in text.split(b"\n")} if len(text) >= MIN_CHARACTERS else set()
                found.discard(None)
                keys += found
                owners += [at] * len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), batch.column(0).take(pa.array(owners, pa.int64()))], ["key", "doc_id"]
            )

    return source.mapInArrow(references, f"key binary, doc_id {source.schema['doc_id'].dataType.simpleString()}")


class LineIndex:
    """Line references, exact counts and filters of a set of documents, in a folder of its own."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or run_dir(spark, "line-index")
        self.references: DataFrame | None = None
        self.counts: DataFrame | None = None
        self.filters: DataFrame | None = None
        self.shards = LEAST_SHARDS

    def _shard(self) -> F.Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).alias("shard")

    def _written(self, frame: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    @staticmethod
    def _counted(references: DataFrame) -> DataFrame:
        return references.distinct().groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Adds documents whose ids the index does not hold yet."""
        added = self._written(line_references(docs, id_col, text_col), "references")
        counts = self._counted(added)
        if self.counts is not None:
            both = self.counts.unionByName(counts).groupBy("key")
            counts = both.agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        self.references = added if self.references is None else self.references.unionByName(added)
        self._replace_counts(self._written(counts, "counts"))

    def delete(self, doc_ids: DataFrame) -> None:
        """Takes away the documents whose ids are in the only column of ``doc_ids``; unknown ids change nothing."""
        if self.references is None:
            return
        gone = doc_ids.toDF("doc_id").distinct()
        affected = self.references.join(gone, "doc_id", "left_semi").select("key").distinct()
        references = self._written(self.references.join(gone, "doc_id", "left_anti"), "references")
        recounted = self._counted(references.join(affected, "key", "left_semi"))
        counts = self._written(self.counts.join(affected, "key", "left_anti").unionByName(recounted), "counts")
        self.references = references
        self._replace_counts(counts)

    def _replace_counts(self, counts: DataFrame) -> None:
        """Brings the filters from the keys that were common to those that are common now."""
        before = None if self.counts is None else self.common_lines().select("key")
        self.counts = counts
        now = self.common_lines().select("key")
        common, needed = now.count(), self.shards
        while common > needed * SHARD_LINES:
            needed *= 2
        if needed > self.shards:
            self.shards, self.filters, before = needed, None, None
        if before is None:
            changes = now.withColumn("change", F.lit(0))
        else:
            kept = now.join(before, "key", "left_semi").withColumn("change", F.lit(0))
            new = now.join(before, "key", "left_anti").withColumn("change", F.lit(1))
            changes = kept.unionByName(new).unionByName(before.join(now, "key", "left_anti").withColumn("change", F.lit(-1)))
        changes = changes.withColumn("shard", self._shard())
        self.filters = self._written(self._updated_filters(changes), "filters")

    def _updated_filters(self, changes: DataFrame) -> DataFrame:
        """One filter per shard; a filter that runs full is rebuilt from the exact keys of its shard."""
        schema = "shard long, filter binary"
        old = self.filters if self.filters is not None else self.spark.createDataFrame([], schema)

        def update(changed: pa.Table, held: pa.Table) -> pa.Table:
            shard = (changed if changed.num_rows else held).column("shard")[0].as_py()
            keys, steps = changed.column("key").to_pylist(), changed.column("change").to_pylist()
            if held.num_rows:
                cells = np.frombuffer(held.column("filter")[0].as_py(), np.uint16).reshape(-1, CuckooFilter.SLOTS)
                present = CuckooFilter([], cells.copy())
                for key, step in zip(keys, steps, strict=True):
                    if step < 0:
                        present.delete(key)
                room = all(present.insert(key) for key, step in zip(keys, steps, strict=True) if step > 0)
            if not held.num_rows or not room:
                present = CuckooFilter([key for key, step in zip(keys, steps, strict=True) if step >= 0])
            return pa.table({"shard": pa.array([shard], pa.int64()), "filter": pa.array([present.table.tobytes()], pa.binary())})

        return changes.groupBy("shard").cogroup(old.groupBy("shard")).applyInArrow(update, schema)

    def common_lines(self) -> DataFrame:
        """``(key, n_docs, last_doc)`` of the keys that enough documents hold."""
        return self.counts.where(F.col("n_docs") >= MIN_DOCUMENTS)

    def _hits(self, docs: DataFrame) -> DataFrame:
        """References of ``docs`` (doc_id, text) that the filters do not rule out."""
        references = line_references(docs).select("key", self._shard(), "doc_id")
        size = self.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
        if size > MAX_FILTER_BYTES:
            return self._dealt_hits(references)
        shared = self.spark.sparkContext.broadcast({row.shard: bytes(row.filter) for row in self.filters.collect()})

        def may_hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter.of_bytes(cells) for shard, cells in shared.value.items()}
            for batch in batches:
                rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                yield batch.filter(pa.array([shard in filters and key in filters[shard] for key, shard in rows], pa.bool_()))

        return references.mapInArrow(may_hold, references.schema).select("key", "doc_id")

    def _dealt_hits(self, references: DataFrame) -> DataFrame:
        """The references that the filters do not rule out, each tested by the task that holds the filter of its shard.

        A filter and its references pass through a task in order, the filter
        first, so that a task holds one filter and one batch at a time.
        """
        none = F.lit(None)
        kind = references.schema["doc_id"].dataType
        filters = self.filters.select(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(SHARD_TASKS - 1))).alias("task"), "filter", none.cast("binary").alias("key"), none.cast(kind).alias("doc_id")
        )
        lines = references.select(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(SHARD_TASKS)).cast("int").alias("task"), none.cast("binary").alias("filter"), "key", "doc_id"
        )
        dealt = filters.unionByName(lines).repartition("shard", "task").sortWithinPartitions("shard", "task", F.col("filter").isNull())

        def may_hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            present, shard = None, None
            for batch in batches:
                kept = []
                for own, cells, key in zip(*(batch.column(at).to_pylist() for at in (0, 2, 3)), strict=True):
                    if cells is not None:
                        present, shard = CuckooFilter.of_bytes(cells), own
                    kept.append(cells is None and shard == own and key in present)
                yield batch.filter(pa.array(kept, pa.bool_())).select(["key", "doc_id"])

        return dealt.mapInArrow(may_hold, schema_of(references, "key", "doc_id"))

    def without_common_lines(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``(row, doc_id, text, n_lines, n_dropped)`` with the text left of each document; see :func:`pack_rows`."""
        packed = pack_rows(docs, id_col, text_col)
        dropped = (
            self._hits(packed.select("doc_id", "text"))
            .join(self.common_lines(), "key")
            .where(F.col("doc_id") != F.col("last_doc"))
            .groupBy("doc_id")
            .agg(F.collect_list("key").alias("dropped"))
        )
        joined = packed.join(dropped, "doc_id", "left").select("row", "doc_id", "text", "dropped")

        def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, n_lines, n_dropped = [], [], []
                for text, keys in zip(byte_texts(batch.column(2)), batch.column(3).to_pylist(), strict=True):
                    n_lines.append(text.count(b"\n") + 1)
                    if keys:
                        gone, lines = set(keys), text.split(b"\n")
                        kept = [line for line in lines if line_key(line) not in gone]
                        n_dropped.append(len(lines) - len(kept))
                        text = b"\n".join(kept)
                    else:
                        n_dropped.append(0)
                    texts.append(text)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        batch.column(1),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                        pa.array(n_lines, pa.int64()),
                        pa.array(n_dropped, pa.int64()),
                    ],
                    ["row", "doc_id", "text", "n_lines", "n_dropped"],
                )

        schema = schema_of(joined, "row", "doc_id", "text").add("n_lines", "long").add("n_dropped", "long")
        return joined.mapInArrow(rewrite, schema)


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines dropped that its own documents share; all columns stay."""
    index = LineIndex(docs.sparkSession)
    index.insert(docs, id_col, text_col)
    return unpack_rows(index.without_common_lines(docs, id_col, text_col), docs.columns, text_col)
