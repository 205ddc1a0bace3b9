"""Session settings shared by the jobs, and per-run working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: times are read and written in UTC, and
# adaptive execution re-plans shuffles (partition coalescing, skew-join
# splitting, broadcast conversion from runtime sizes).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str, master: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`JOB_SETTINGS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    pin_utc(spark)
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Read and write times in UTC: the typing rules and the day and hour buckets are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Read a JSON object that repeats a key with its last value, as most parsers do, instead of refusing it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The folder that the whole cluster shares, for streaming checkpoints and run folders.

    ``spark.checkpoint.dir`` names it; where that is unset, a folder inside
    the warehouse serves, which every executor reaches as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared").rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/lendlake-runs/{name}-{uuid.uuid4().hex[:12]}"
