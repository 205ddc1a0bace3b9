"""Structured Streaming jobs over the call-file drop and the loan-application topic.

Every job keeps its progress (files or offsets read, aggregation state) in
its checkpoint folder, so after a stop it resumes where it left off.  Sinks
are written with ``foreachBatch`` in one of two exactly-once ways:

* aggregates run in ``complete`` mode and replace their table with the
  current totals after each batch;
* appended rows go to a folder named after the batch id, replaced when a
  batch is re-run after a failure, so no batch's rows land twice; the
  de-duplication stream appends the ids a batch updated (update mode) and
  its reader keeps the earliest version per id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.operators import messages as msg_ops
from lendlake.sources.tables import write_parquet

# Trigger that processes everything available, in as many batches as the
# source's per-batch limits make, then stops.
AVAILABLE_NOW = {"availableNow": True}

BATCH_COLUMN = "batch_id"


def _start(stream: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def start_appending(stream: DataFrame, mode: str, write: Callable[[DataFrame, str], None], path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Run ``stream`` with a folder per batch under ``path``; ``write`` takes a batch and its folder."""
    return _start(stream, mode, lambda batch, batch_id: write(batch, _batch_folder(path, batch_id)), checkpoint, trigger, None)


def read_appended(spark, path: str) -> DataFrame:
    """Rows appended by a batch-folder sink, without the batch column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


# ---------------------------------------------------------------- calls


def start_call_status_counts(lines: DataFrame, table_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Running count of call lines per region and status over a stream of call files.

    The file source records every processed file in the checkpoint, so a
    restart processes only new files and each line counts once.
    """
    counts = lines.groupBy("region_code", "call_status").agg(F.count(F.lit(1)).alias("lines_count"))

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, table_path)

    return _start(counts, "complete", replace_table, checkpoint, trigger, None)


# ---------------------------------------------------------------- messages


def start_flatten(records: DataFrame, flat_path: str, quarantine_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Flatten each new topic record into document rows (with its partition and offset).

    Each batch is parsed once (persisted for its two outputs): flat rows go
    to the flat table, records that give no row to the quarantine with
    their raw value.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = msg_ops.parse_messages(batch).persist()
        try:
            flat = msg_ops.flatten_messages(parsed, keep=["partition", "offset"])
            write_parquet(flat, _batch_folder(flat_path, batch_id))
            write_parquet(msg_ops.parse_quarantine(parsed), _batch_folder(quarantine_path, batch_id))
        finally:
            parsed.unpersist()

    return _start(records, "append", write_batch, checkpoint, trigger, None)


def start_message_mart(records: DataFrame, mart_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Running message mart per region, risk level and decision.

    The state holds sums and counts per group; after each batch the mart
    table is replaced with the current counts, whole-number totals and
    rounded means.
    """
    flat = msg_ops.flat_layer(records)
    state = flat.groupBy("region_code", "risk_level", "decision_status").agg(
        F.count(F.lit(1)).alias("applications_count"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("score_n"),
        F.sum("term_months").alias("term_sum"),
        F.count("term_months").alias("term_n"),
    )

    def mean(total: str, n: str):
        return F.round(F.col(total).cast("double") / F.col(n), 2)

    def replace_mart(batch: DataFrame, batch_id: int) -> None:
        mart = batch.select(
            "region_code",
            "risk_level",
            "decision_status",
            "applications_count",
            mean("amount_sum", "amount_n").alias("avg_amount"),
            F.col("amount_sum").cast("bigint").alias("total_amount"),
            mean("score_sum", "score_n").alias("avg_score"),
            mean("term_sum", "term_n").alias("avg_term_months"),
        )
        write_parquet(mart, mart_path)

    return _start(state, "complete", replace_mart, checkpoint, trigger, None)


def start_hourly_decisions(records: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Hourly decision counts by submission time, late records included.

    No watermark is set, so a window stays open for records however late;
    the state is one count per hour and decision.
    """
    hourly = msg_ops.hourly_decisions(msg_ops.parse_messages(records))

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, table_path)

    return _start(hourly, "complete", replace_table, checkpoint, trigger, None)


def start_dedup(records: DataFrame, output_path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Pass on the first message per application id, across batches and restarts.

    The first message of an id is the one with the least append time (then
    partition, offset).  A streaming aggregation keeps that minimum per id
    in the state store (checkpointed with the query), so each batch costs
    lookups for its own ids only.  In update mode a batch emits the ids
    whose first message is new, or earlier than the one passed on before
    (a record of another partition arriving late); :func:`read_firsts`
    resolves such corrections.
    """
    parsed = msg_ops.parse_messages(records).where(F.col("msg.application_id").isNotNull())
    firsts = parsed.groupBy(F.col("msg.application_id").alias("application_id")).agg(
        F.min(
            F.struct("timestamp", "partition", "offset", F.col("msg.decision_status").alias("decision_status"))
        ).alias("m")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, _batch_folder(output_path, batch_id))

    return _start(firsts, "update", write_batch, checkpoint, trigger, None)


def read_firsts(spark, path: str) -> DataFrame:
    """The first message per application id from the dedup output (earliest version per id)."""
    return (
        read_appended(spark, path)
        .groupBy("application_id")
        .agg(F.min("m").alias("m"))
        .select("application_id", "m.partition", "m.offset", "m.timestamp", "m.decision_status")
    )
