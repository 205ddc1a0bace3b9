"""Readers and writers for file tables: raw CSV drops and Parquet layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendlake.schemas import text_schema


# A NUL character: never part of a text value, so no text is read as NULL.
NEVER_TEXT = "\u0000"


def read_raw_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a header CSV under a declared all-text schema.

    Declaring the schema skips the inference pass (one read of the file
    instead of two) and keeps every value as it was written, so typing is
    done once, by the job, with rules that never fail a line.  An empty
    field (``a,,b``) is read as NULL and a quoted empty one (``a,"",b``) as
    empty text, so the two stay apart; no text value is taken for NULL.
    """
    return (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", False)
        .option("nullValue", NEVER_TEXT)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a header CSV, inferring column types unless a schema is given."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet layer written by an earlier job."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a raw table from CSV (``*.csv`` or a folder of them) or Parquet.

    CSV is read under an all-text schema of ``columns``; Parquet keeps the
    types stored in its files.
    """
    if path.rstrip("/").lower().endswith(".csv"):
        if columns is None:
            raise ValueError("reading a CSV drop needs its column names")
        return read_raw_csv(spark, path, columns)
    return read_parquet(spark, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system the session can reach (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a whole output folder with Parquet files."""
    df.write.mode("overwrite").parquet(path)


# CSV writer settings: values are written as they are (the writer would
# otherwise trim surrounding spaces), NULL as an empty field and empty text
# as a quoted empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace an output folder with header CSV files."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_csv_single(df: DataFrame, path: str) -> None:
    """Replace an output folder with exactly one header CSV file.

    Only for small reports: all rows pass through one task.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
