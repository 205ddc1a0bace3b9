"""Contacts with people from all sources in one shape, and dimensions whose keys last.

A dimension is a folder to which each load appends the members it meets for the
first time. Rows are never rewritten, so a key once given stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.parsing import parse_iso_z_timestamp
from lendlake.functions.rules import person_number
from lendlake.operators.calls import with_call_ts
from lendlake.operators.people import CLIENT_PREFIX, CUSTOMER_PREFIX
from lendlake.sources.tables import path_exists, read_parquet

UNKNOWN_KEY = 0


def _contacts(frame: DataFrame, source: str, source_id: str, time: Column, person: Column, region: str) -> DataFrame:
    code = F.upper(F.trim(F.col(region)))
    return frame.select(
        F.lit(source).alias("source"),
        F.col(source_id).alias("source_id"),
        time.alias("contact_ts"),
        person.alias("customer_number"),
        F.when(code != "", code).alias("region_code"),
    )


def application_contacts(typed_applications: DataFrame) -> DataFrame:
    """One contact per application line."""
    person = person_number("customer_id", CUSTOMER_PREFIX)
    return _contacts(typed_applications, "application", "application_id", F.col("event_ts"), person, "region_code")


def message_contacts(parsed_messages: DataFrame) -> DataFrame:
    """One contact per topic record that holds a message."""
    person = person_number("msg.customer.customer_id", CUSTOMER_PREFIX)
    messages = parsed_messages.where("msg IS NOT NULL")
    return _contacts(messages, "message", "msg.application_id", parse_iso_z_timestamp("msg.submitted_at"), person, "msg.customer.region")


def call_contacts(keyed_calls: DataFrame) -> DataFrame:
    """One contact per call of the keyed table."""
    person = person_number("client_id", CLIENT_PREFIX)
    return _contacts(with_call_ts(keyed_calls), "call", "call_id", F.col("call_ts"), person, "region_code")


def with_new_members(contacts: DataFrame, path: str, value: str, key: str) -> DataFrame:
    """Appends the values of ``contacts`` that the dimension at ``path`` lacks, each with a new key; returns the dimension.

    The unknown member, with key 0 and no value, is there from the first load
    on. New keys follow the greatest one; they have gaps, so that no task needs
    to see all new members.
    """
    spark = contacts.sparkSession
    schema = f"{key} long, {value} {contacts.schema[value].dataType.simpleString()}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(UNKNOWN_KEY, None)], schema).coalesce(1).write.mode("overwrite").parquet(path)
    known = read_parquet(spark, path)
    greatest = known.agg(F.max(key)).first()[0]
    new = contacts.select(value).where(F.col(value).isNotNull()).distinct().join(known, value, "left_anti")
    new.select((F.monotonically_increasing_id() + greatest + 1).alias(key), value).write.mode("append").parquet(path)
    return read_parquet(spark, path)


def keyed_by(contacts: DataFrame, dimension: DataFrame, value: str, key: str) -> DataFrame:
    """``contacts`` with the member's key in place of its value; NULL becomes the unknown member."""
    members = dimension.where(F.col(value).isNotNull())
    return contacts.join(members, value, "left").withColumn(key, F.when(F.col(value).isNull(), F.lit(UNKNOWN_KEY)).otherwise(F.col(key))).drop(value)
