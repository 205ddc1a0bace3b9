"""Kafka topics as batch and streaming DataFrames.

Reading and writing go through Spark's own Kafka connector
(``spark-sql-kafka-0-10``, which a deployment must put on the classpath).
Credentials come from the caller and are placed only in connector options,
never logged.  A folder of Parquet files holding Kafka's record columns
(``key, value, topic, partition, offset, timestamp, timestampType``) can
stand in for a topic, for example a landed copy of one.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.schemas import KAFKA_RECORD_SCHEMA


@dataclass(frozen=True)
class KafkaAuth:
    """SASL credentials for a broker that requires them."""

    username: str
    password: str = field(repr=False)
    mechanism: str = "SCRAM-SHA-512"
    protocol: str = "SASL_SSL"

    def options(self) -> dict[str, str]:
        module = (
            "org.apache.kafka.common.security.scram.ScramLoginModule"
            if self.mechanism.startswith("SCRAM")
            else "org.apache.kafka.common.security.plain.PlainLoginModule"
        )
        jaas = f'{module} required username="{self.username}" password="{self.password}";'
        return {
            "kafka.security.protocol": self.protocol,
            "kafka.sasl.mechanism": self.mechanism,
            "kafka.sasl.jaas.config": jaas,
        }


def connection_options(servers: str, auth: KafkaAuth | None = None) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": servers}
    if auth is not None:
        opts.update(auth.options())
    return opts


def offsets_json(topic: str, offsets: dict[int, int]) -> str:
    """Per-partition offsets in the connector's JSON form (``-2`` = earliest, ``-1`` = latest)."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


def read_options(
    servers: str,
    topic: str,
    auth: KafkaAuth | None = None,
    starting: str | dict[int, int] = "earliest",
    ending: str | dict[int, int] = "latest",
) -> dict[str, str]:
    """Options of a bounded read of ``topic`` between two offset positions."""
    opts = connection_options(servers, auth)
    opts["subscribe"] = topic
    opts["startingOffsets"] = starting if isinstance(starting, str) else offsets_json(topic, starting)
    opts["endingOffsets"] = ending if isinstance(ending, str) else offsets_json(topic, ending)
    opts["failOnDataLoss"] = "true"
    return opts


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    auth: KafkaAuth | None = None,
    starting: str | dict[int, int] = "earliest",
    ending: str | dict[int, int] = "latest",
) -> DataFrame:
    """Batch read of a topic between two offset positions (default: all of it)."""
    return spark.read.format("kafka").options(**read_options(servers, topic, auth, starting, ending)).load()


def read_topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    auth: KafkaAuth | None = None,
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a topic; progress is kept in the query's checkpoint."""
    opts = connection_options(servers, auth)
    opts["subscribe"] = topic
    opts["startingOffsets"] = starting
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**opts).load()


def write_options(servers: str, topic: str, auth: KafkaAuth | None = None) -> dict[str, str]:
    opts = connection_options(servers, auth)
    opts["topic"] = topic
    return opts


def write_topic(records: DataFrame, servers: str, topic: str, auth: KafkaAuth | None = None) -> None:
    """Append records (a ``value`` column, optional ``key``) to a topic; the broker assigns positions."""
    cols = [F.col("value").cast("binary").alias("value")]
    if "key" in records.columns:
        cols.insert(0, F.col("key").cast("binary").alias("key"))
    records.select(*cols).write.format("kafka").options(**write_options(servers, topic, auth)).save()


def topic_files_path(path: str) -> str:
    """Path pattern of a Parquet topic copy: a folder as is, a single file as an exact-match glob.

    Streaming sources list folders, so a single file is addressed by a glob
    that matches only it.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        stem, dot, ext = tail.rpartition(".")
        return os.path.join(head, f"{stem}[.]{ext}") if dot else path
    return path


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a Parquet copy of a topic."""
    return spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(path)


def read_topic_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet copy of a topic; new files are picked up as they land."""
    reader = spark.readStream.schema(KAFKA_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic_files_path(path))


def append_topic_files(records: DataFrame, path: str) -> None:
    """Append records (``value``, optional ``key``) to a landing folder in the topic's record layout.

    Positions and append times are the broker's to assign, so they are left
    NULL here.
    """
    key = F.col("key").cast("binary") if "key" in records.columns else F.lit(None).cast("binary")
    out = records.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("timestampType"),
    )
    out.write.mode("append").parquet(path)
