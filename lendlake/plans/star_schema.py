"""A star schema of contacts: one fact per application line, topic message and call, with customer and region dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import contacts as ops
from lendlake.operators.messages import parse_messages
from lendlake.plans.applications import typed
from lendlake.plans.calls import keyed
from lendlake.plans.inputs import topic_records
from lendlake.session import run_dir
from lendlake.sources.tables import read_parquet, write_parquet

# Folder of each dimension, with its value and key columns.
DIMENSIONS = {"customers": ("customer_number", "customer_key"), "regions": ("region_code", "region_key")}
FACT_COLUMNS = ["source", "source_id", "contact_ts", "customer_key", "region_key"]


class UnknownMember(ValueError):
    """A fact's key is missing from its dimension."""


def load_contacts(contacts: DataFrame, folder: str, load: str) -> DataFrame:
    """Loads contacts into the star schema under ``folder``; returns the facts of this load.

    Keys given by earlier loads stay. Doing a load again, by its name, replaces
    its facts.
    """
    spark = contacts.sparkSession
    write_parquet(contacts, f"{folder}/staged/{load}")
    staged = facts = read_parquet(spark, f"{folder}/staged/{load}")
    dimensions = {}
    for name, (value, key) in DIMENSIONS.items():
        dimensions[name] = ops.with_new_members(staged, f"{folder}/{name}", value, key)
        facts = ops.keyed_by(facts, dimensions[name], value, key)
    path = f"{folder}/facts/load={load}"
    write_parquet(facts.select(FACT_COLUMNS), path)
    written = read_parquet(spark, path)
    for name, (_, key) in DIMENSIONS.items():
        lost = written.join(dimensions[name], key, "left_anti").first()
        if lost or written.where(f"{key} IS NULL").first():
            raise UnknownMember(f"{path} holds a {key} that {name} lacks")
    return written


def contact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All facts with the values of their members."""
    facts = read_parquet(spark, f"{folder}/facts").select(FACT_COLUMNS)
    for name, (_, key) in DIMENSIONS.items():
        facts = facts.join(read_parquet(spark, f"{folder}/{name}"), key)
    return facts.select("source", "source_id", "contact_ts", "customer_key", "customer_number", "region_key", "region_code")


def contact_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Loads applications, messages and calls one after the other; returns all facts with their members' values."""
    folder = run_dir(spark, "contact_star_schema")
    load_contacts(ops.application_contacts(typed(spark, root)), folder, "applications")
    load_contacts(ops.message_contacts(parse_messages(topic_records(spark, root))), folder, "messages")
    load_contacts(ops.call_contacts(keyed(spark, root)), folder, "calls")
    return contact_rows(spark, folder)
