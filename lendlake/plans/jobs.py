"""Batch jobs: each reads its inputs, writes its outputs and returns them read back.

Outputs are replaced wholesale (``overwrite``), so a rerun, also after a
failed run, leaves exactly one run's results.  Large inputs are read once
and typed once; later steps read the written Parquet layer, pruned to the
columns they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.rules import round2, rounded_percent
from lendlake.operators import applications as apps
from lendlake.operators import calls as calls_ops
from lendlake.operators import messages as msg_ops
from lendlake.operators import quality
from lendlake.schemas import APPLICATION_COLUMNS
from lendlake.sources.tables import path_exists, read_parquet, write_csv_single, write_parquet

# ---------------------------------------------------------------- applications

# The three application marts as grouping sets of one aggregation.
MART_KEYS = {
    "dm_region": ["region_code"],
    "dm_product_risk": ["product_type", "risk_level"],
    "dm_decision_channel": ["channel", "decision_status"],
}
_ALL_MART_KEYS = ["region_code", "product_type", "risk_level", "channel", "decision_status"]


def _mart_bits(keys: list[str]) -> int:
    n = len(_ALL_MART_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(_ALL_MART_KEYS) if k not in keys)


def stacked_application_marts(typed: DataFrame) -> DataFrame:
    """The three marts as grouping sets of one aggregation: one scan and one shuffle of the typed layer.

    ``gid`` (the grouping id) tells which mart a row belongs to; the result
    holds one row per group of any mart, so it is small.
    """
    return typed.groupingSets(list(MART_KEYS.values()), *_ALL_MART_KEYS).agg(
        F.grouping_id(*_ALL_MART_KEYS).alias("gid"),
        F.count(F.lit(1)).alias("applications_count"),
        F.sum("requested_amount").alias("total_requested_amount"),
        F.sum("approved_amount").alias("total_approved_amount"),
        round2(F.avg("credit_score")).alias("avg_credit_score"),
        round2(F.avg("processing_time_sec")).alias("avg_processing_time_sec"),
        rounded_percent(F.sum("is_approved"), F.count(F.lit(1))).alias("approval_rate_percent"),
        rounded_percent(F.sum("is_manual_review"), F.count(F.lit(1))).alias("manual_review_rate_percent"),
        rounded_percent(F.sum("is_rejected"), F.count(F.lit(1))).alias("rejection_rate_percent"),
        round2(F.avg("requested_amount")).alias("avg_requested_amount"),
        round2(F.avg("approved_amount")).alias("avg_approved_amount"),
    )


# Output columns of each mart, in order.
MART_COLUMNS = {
    "dm_region": [
        "region_code", "applications_count", "total_requested_amount", "total_approved_amount",
        "avg_credit_score", "avg_processing_time_sec", "approval_rate_percent", "manual_review_rate_percent",
    ],
    "dm_product_risk": [
        "product_type", "risk_level", "applications_count", "total_requested_amount", "total_approved_amount",
        "avg_credit_score", "approval_rate_percent", "rejection_rate_percent",
    ],
    "dm_decision_channel": [
        "channel", "decision_status", "applications_count", "avg_requested_amount", "avg_approved_amount",
        "avg_processing_time_sec",
    ],
}


STACKED_MART_COLUMNS = [
    "region_code", "product_type", "risk_level", "channel", "decision_status", "applications_count",
    "total_requested_amount", "total_approved_amount", "avg_requested_amount", "avg_approved_amount", "avg_credit_score",
    "avg_processing_time_sec", "approval_rate_percent", "manual_review_rate_percent", "rejection_rate_percent",
]


def split_marts(stacked: DataFrame) -> dict[str, DataFrame]:
    """Each mart's rows and columns out of the stacked grouping-sets result."""
    return {
        name: stacked.where(F.col("gid") == _mart_bits(keys)).select(*MART_COLUMNS[name])
        for name, keys in MART_KEYS.items()
    }


def applications_batch_etl(raw: DataFrame, output_root: str) -> dict[str, DataFrame]:
    """Raw application lines -> typed layer, three marts and the quality report under ``output_root``.

    Writes ``cleaned`` (Parquet), ``dm_region``, ``dm_product_risk``,
    ``dm_decision_channel`` (Parquet) and ``quality_report`` (one header CSV
    file).  The raw input is read once; the three marts come from one
    grouping-sets pass over the typed Parquet layer (kept in
    ``marts_stacked``) and the report from one more aggregation pass.
    """
    spark = raw.sparkSession
    root = output_root.rstrip("/")
    write_parquet(apps.type_applications(raw), f"{root}/cleaned")
    typed = read_parquet(spark, f"{root}/cleaned")
    write_parquet(stacked_application_marts(typed), f"{root}/marts_stacked")
    marts = split_marts(read_parquet(spark, f"{root}/marts_stacked"))
    for name, mart in marts.items():
        write_parquet(mart, f"{root}/{name}")
    write_csv_single(quality.applications_quality_report(typed), f"{root}/quality_report")
    result = {"cleaned": typed}
    for name in marts:
        result[name] = read_parquet(spark, f"{root}/{name}")
    result["quality_report"] = (
        spark.read.option("header", True).schema("metric_name string, metric_value string").csv(f"{root}/quality_report")
    )
    return result


def applications_curated_layer(raw: DataFrame, output_root: str) -> DataFrame:
    """Write the curated layer (``curated``) and the rejected raw lines with all their reasons (``quarantine``).

    The raw lines are read and typed once, into ``checked``, which keeps the
    raw text of the rejected ones only; the layer has one row per distinct
    accepted line.
    """
    spark = raw.sparkSession
    root = output_root.rstrip("/")
    accepted = F.size("reasons") == 0
    raw_text = [F.when(~accepted, F.col(c)).alias(c) for c in APPLICATION_COLUMNS]
    checked = apps.curated_lines(raw).select("reasons", F.when(accepted, F.col("line")).alias("line"), *raw_text)
    write_parquet(checked, f"{root}/checked")
    checked = read_parquet(spark, f"{root}/checked")
    write_parquet(checked.where(accepted).select("line.*").distinct(), f"{root}/curated")
    write_parquet(checked.where(~accepted).drop("line"), f"{root}/quarantine")
    return read_parquet(spark, f"{root}/curated")


def applications_marts_stacked(typed: DataFrame, output_path: str) -> DataFrame:
    """Write the three marts as one table; ``grouping_id`` counts them from 1 in the order of :data:`MART_KEYS`."""
    stacked = stacked_application_marts(typed)
    numbers = {name: number for number, name in enumerate(MART_KEYS, 1)}
    number = F.coalesce(*(F.when(F.col("gid") == _mart_bits(MART_KEYS[name]), number) for name, number in numbers.items()))

    def value(column: str) -> Column:
        holders = [number for name, number in numbers.items() if column in MART_COLUMNS[name]]
        return F.when(F.col("grouping_id").isin(holders), F.col(column)).alias(column)

    numbered = stacked.withColumn("grouping_id", number)
    write_parquet(numbered.select("grouping_id", *map(value, STACKED_MART_COLUMNS)), output_path)
    return read_parquet(typed.sparkSession, output_path)


def applications_latest_version_job(raw: DataFrame, output_path: str) -> DataFrame:
    """Write the de-duplicated applications layer (one row per id) and return it."""
    write_parquet(apps.latest_versions(apps.type_applications(raw)), output_path)
    return read_parquet(raw.sparkSession, output_path)


def application_cast_failures_job(raw: DataFrame, output_path: str) -> DataFrame:
    """Write the quarantine list of untypeable values, apart from the typed layer, and return it."""
    failures = quality.cast_failures(quality.with_raw_checked_columns(raw, apps.typed_application_columns()))
    write_parquet(failures, output_path)
    return read_parquet(raw.sparkSession, output_path)


# ---------------------------------------------------------------- calls


class KeyViolation(RuntimeError):
    """The written call table holds a call_id more than once."""


def check_unique_key(table: DataFrame, key: str = "call_id") -> None:
    """Fail when ``key`` repeats in ``table`` (reads only the key column)."""
    dup = table.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise KeyViolation(f"{key} is not unique, e.g. {dup[0][key]!r}")


def calls_keyed_load(raw: DataFrame, table_path: str, rejected_path: str) -> DataFrame:
    """Load raw call lines into the keyed call table; rejected lines go to their own output.

    The raw lines are read and classified once (distinct lines with their
    reject reason) into ``<rejected_path>_classified``; the table and the
    rejected lines are both cut from that staged copy.  The table is checked
    for a unique ``call_id`` after it is written; the job fails otherwise.
    """
    spark = raw.sparkSession
    staged = f"{rejected_path.rstrip('/')}_classified"
    write_parquet(calls_ops.classified_call_lines(raw), staged)
    classified = read_parquet(spark, staged)
    write_parquet(calls_ops.keyed_from_classified(classified), table_path)
    write_parquet(calls_ops.rejected_from_classified(classified), rejected_path)
    table = read_parquet(spark, table_path)
    check_unique_key(table)
    return table


class SnapshotMismatch(RuntimeError):
    """The snapshot does not hold as many rows as its source table."""


def calls_snapshot_export(table: DataFrame, snapshot_path: str) -> DataFrame:
    """Copy the whole call table to ``snapshot_path`` as Parquet and verify the row count."""
    write_parquet(table, snapshot_path)
    snapshot = read_parquet(table.sparkSession, snapshot_path)
    source_rows, copied_rows = table.count(), snapshot.count()
    if source_rows != copied_rows:
        raise SnapshotMismatch(f"snapshot holds {copied_rows} rows, table {source_rows}")
    return snapshot


def calls_dashboard_refresh(table: DataFrame, output_root: str) -> DataFrame:
    """Compute the five dashboard charts in one pass and write each as its own table.

    The stacked chart rows are small; they are written once and each chart
    is split from that written copy.
    """
    spark = table.sparkSession
    root = output_root.rstrip("/")
    write_parquet(calls_ops.dashboard_tables(table), f"{root}/dashboard")
    stacked = read_parquet(spark, f"{root}/dashboard")
    for chart in calls_ops.DASHBOARD_CHARTS:
        write_parquet(calls_ops.chart_table(stacked, chart), f"{root}/{chart}")
    return stacked


def calls_reload_upsert(table: DataFrame, reloads: DataFrame, output_root: str) -> DataFrame:
    """Merge re-delivered call files into the call table; write the new table and the applied-files log.

    The merged table goes to ``<root>/table``; ``<root>/applied_files`` records
    each delivered file with its load time, lines read and calls it won.
    The merge is deterministic, so rerunning it with the same files yields
    the same table; ``call_id`` stays unique by construction (unique table
    rows not won by a reload, plus one winner per id).
    """
    spark = table.sparkSession
    root = output_root.rstrip("/")
    winners = calls_ops.reload_winners(reloads)
    write_parquet(calls_ops.upsert_reloads(table, winners), f"{root}/table")
    write_parquet(calls_ops.applied_files(reloads, winners), f"{root}/applied_files")
    return read_parquet(spark, f"{root}/table")


# ---------------------------------------------------------------- messages


def messages_flatten_job(records: DataFrame, output_root: str) -> DataFrame:
    """Topic records -> the flat layer (``kafka_flat``) and the records it drops (``kafka_quarantine``).

    The topic is read and each message parsed once: one pass writes the
    exploded rows (flat rows, plus the raw value of records without any
    document) to ``kafka_exploded``, and both outputs are cut from it.
    """
    spark = records.sparkSession
    root = output_root.rstrip("/")
    write_parquet(msg_ops.exploded_records(msg_ops.parse_messages(records)), f"{root}/kafka_exploded")
    exploded = read_parquet(spark, f"{root}/kafka_exploded")
    write_parquet(msg_ops.flat_from_exploded(exploded), f"{root}/kafka_flat")
    write_parquet(msg_ops.quarantine_from_exploded(exploded), f"{root}/kafka_quarantine")
    return read_parquet(spark, f"{root}/kafka_flat")


def message_analytics_job(flat_path: str, output_root: str) -> dict[str, DataFrame]:
    """Flat layer -> the message mart (Parquet) and the message quality report (one CSV file)."""
    spark = SparkSession.getActiveSession()
    root = output_root.rstrip("/")
    flat = read_parquet(spark, flat_path)
    write_parquet(msg_ops.message_analytics(flat), f"{root}/kafka_analytics")
    write_csv_single(quality.message_quality_report(flat), f"{root}/kafka_quality_report")
    return {
        "kafka_analytics": read_parquet(spark, f"{root}/kafka_analytics"),
        "kafka_quality_report": spark.read.option("header", True)
        .schema("metric_name string, metric_value string")
        .csv(f"{root}/kafka_quality_report"),
    }


def load_offsets(spark: SparkSession, state_path: str) -> dict[int, int]:
    """The start offsets stored by successful runs (empty when there is none).

    Every run appends the offsets it reached; offsets only grow, so the
    largest per partition is the newest.
    """
    path = f"{state_path.rstrip('/')}/offsets"
    if not path_exists(spark, path):
        return {}
    stored = spark.read.schema("partition int, next_offset bigint").parquet(path)
    return {int(r[0]): int(r[1]) for r in stored.groupBy("partition").agg(F.max("next_offset")).collect()}


def messages_offset_range_read(records: DataFrame, state_path: str, output_path: str) -> DataFrame:
    """Read the records after the stored offsets, write them, then store the next offsets.

    Offsets are appended in one file after the output is written and nothing
    stored is ever replaced, so a failed run changes no offsets and the next
    run reads the same records again.
    """
    spark = records.sparkSession
    state = state_path.rstrip("/")
    start = load_offsets(spark, state)
    batch = msg_ops.from_offsets(records, start)
    write_parquet(batch, output_path)
    written = read_parquet(spark, output_path)
    reached = written.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    reached.coalesce(1).write.mode("append").parquet(f"{state}/offsets")
    return written


def publish_messages(typed: DataFrame, sink) -> DataFrame:
    """Encode typed application lines as JSON messages and hand them to ``sink`` (no key).

    ``sink`` is a callable taking the records DataFrame, e.g. a Kafka
    writer or a landing-folder writer.  Returns the records sent.
    """
    records = msg_ops.encode_messages(typed)
    sink(records.select("value"))
    return records


def calls_load_snapshot_dashboard(raw: DataFrame, output_root: str) -> dict[str, DataFrame]:
    """The whole call-records flow: keyed load, one-off snapshot and the five dashboard tables.

    Writes ``calls`` (the keyed table), ``calls_rejected_lines``,
    ``snapshot`` and ``dashboard`` under ``output_root``; the snapshot and
    the charts read the written table.
    """
    root = output_root.rstrip("/")
    table = calls_keyed_load(raw, f"{root}/calls", f"{root}/calls_rejected_lines")
    snapshot = calls_snapshot_export(table, f"{root}/snapshot")
    dashboard = calls_dashboard_refresh(table, f"{root}/dashboard")
    return {"calls": table, "snapshot": snapshot, "dashboard": dashboard}


def messages_consume(records: DataFrame, output_root: str) -> dict[str, DataFrame]:
    """The whole consumer flow: flat layer and quarantine, then the message mart and quality report."""
    root = output_root.rstrip("/")
    flat = messages_flatten_job(records, root)
    return {"kafka_flat": flat, **message_analytics_job(f"{root}/kafka_flat", root)}
