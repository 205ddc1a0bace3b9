"""Loading the raw tables of a data root.

A data root is a folder holding one table per name, either as
``<name>.parquet`` or as a ``<name>.csv`` drop.  Raw text tables are always
exposed with their text columns; typing is the jobs' work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.schemas import APPLICATION_COLUMNS, CALL_COLUMNS
from lendlake.session import pin_utc
from lendlake.sources.tables import path_exists, read_parquet, read_raw_csv

APPLICATIONS = "loan_applications"
MESSAGES = "loan_messages"
CALLS = "call_records"
CALL_RELOADS = "call_reloads"

RAW_TEXT_COLUMNS = {APPLICATIONS: APPLICATION_COLUMNS, CALLS: CALL_COLUMNS}


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of data root ``root`` (Parquet, or a CSV drop for text tables).

    The session is pinned to UTC first, as every time rule of the queries is.
    """
    pin_utc(spark)
    base = f"{root.rstrip('/')}/{name}"
    csv_path = f"{base}.csv"
    if name in RAW_TEXT_COLUMNS and path_exists(spark, csv_path):
        return read_raw_csv(spark, csv_path, RAW_TEXT_COLUMNS[name])
    df = read_parquet(spark, f"{base}.parquet")
    if name in RAW_TEXT_COLUMNS:
        return df.select(*RAW_TEXT_COLUMNS[name])
    return df


def raw_with_position(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, list[str]]:
    """A raw text table plus columns naming each line's place (file name, row index) when stored as Parquet."""
    pin_utc(spark)
    base = f"{root.rstrip('/')}/{name}"
    if path_exists(spark, f"{base}.csv"):
        return load(spark, root, name), []
    df = read_parquet(spark, f"{base}.parquet")
    position = [F.col("_metadata.file_name").alias("_line_file"), F.col("_metadata.row_index").alias("_line_row")]
    return df.select(*RAW_TEXT_COLUMNS[name], *position), ["_line_file", "_line_row"]


def raw_applications(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, APPLICATIONS)


def raw_calls(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, CALLS)


def with_load_time(reloads: DataFrame) -> DataFrame:
    """Re-delivered lines with ``loaded_at`` as a time, also where they come from CSV; an unreadable time is an error."""
    return reloads.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


def call_reloads(spark: SparkSession, root: str) -> DataFrame:
    return with_load_time(load(spark, root, CALL_RELOADS))


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, MESSAGES)
