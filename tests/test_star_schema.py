"""Star schema of contacts: facts against direct SQL, and keys over several loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lendlake.plans import star_schema
from lendlake.plans.timelines_sql import CONTACT_FACTS_SQL
from tests.compare import assert_same
from tests.conftest import data_dir

CONTACT = "source string, source_id string, contact_ts timestamp, customer_number long, region_code string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facts_match_reference_sql_and_keys_tell_members_apart(spark, folder):
    root = os.path.join(data_dir(), folder)
    facts = star_schema.contact_star_schema(spark, root).cache()
    assert assert_same(facts.drop("customer_key", "region_key"), root, CONTACT_FACTS_SQL)
    for value, key in star_schema.DIMENSIONS.values():
        members = facts.select(key, value).distinct()
        assert members.count() == members.select(key).distinct().count() == members.select(value).distinct().count()
        assert members.where((F.col(key) == 0) != F.col(value).isNull()).isEmpty()
        assert members.where(f"{key} < 0 OR {key} IS NULL").isEmpty()
    facts.unpersist()


def test_later_loads_keep_keys_and_add_members(spark, scratch_dir):
    folder = f"{scratch_dir}/star"

    def load(name: str, people: list[int | None]) -> dict:
        rows = [("call", str(person), None, person, None if person is None else f"R{person % 2}") for person in people]
        star_schema.load_contacts(spark.createDataFrame(rows, CONTACT), folder, name)
        customers = spark.read.parquet(f"{folder}/customers").collect()
        assert len({row.customer_key for row in customers}) == len(customers)
        return {row.customer_number: row.customer_key for row in customers}

    first = load("monday", [1, 2, 2, None])
    assert first[None] == 0 and len(first) == 3
    second = load("tuesday", [2, 3, 4])
    assert len(second) == 5 and first.items() <= second.items()
    assert load("tuesday", [2, 3, 4]) == second
    assert load("wednesday", []) == second
    assert star_schema.contact_rows(spark, folder).count() == 7
