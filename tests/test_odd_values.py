"""Hand-made values that are easy to get wrong; all of them are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendlake.functions.parsing import parse_decimal
from lendlake.functions.rules import person_number, rounded_percent
from lendlake.operators import messages
from lendlake.plans import jobs

PASSPORT = '{"application_id":"loan_1","documents":[{"type":"passport","status":"verified"},5]}'


def records(spark, *values):
    rows = [(value.encode(), "loans", 0, at) for at, value in enumerate(values)]
    frame = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    return frame.withColumn("timestamp", F.current_timestamp())


def test_an_odd_document_does_not_cost_the_others(spark):
    flat = messages.flat_layer(records(spark, PASSPORT)).select("document_type", "document_status").collect()
    assert len(flat) == 2 and {tuple(r) for r in flat} == {
        ("passport", "verified"),
        (None, None),
    }


@pytest.mark.parametrize("value", [PASSPORT + " trailing", PASSPORT + PASSPORT, PASSPORT + "," + PASSPORT, "{'application_id':'loan_1'}", "[]", "7", ""])
def test_values_that_are_not_one_json_object_are_quarantined(spark, value):
    exploded = messages.exploded_records(messages.parse_messages(records(spark, value)))
    assert [(r.is_flat, r.reason) for r in exploded.collect()] == [(False, messages.NOT_JSON)]


@pytest.mark.parametrize("tail", ["]", "] garbage", '},{"application_id":"loan_2"}]', " garbage", "\0"])
def test_text_after_the_object_makes_no_message_anywhere(spark, tail):
    topic = records(spark, PASSPORT + tail, PASSPORT + tail)
    assert messages.flat_layer(topic).isEmpty()
    assert messages.schema_drift(topic).isEmpty()
    assert [(r.application_id, r.copies_count) for r in messages.republished_copies(topic).collect()] == [(None, 2)]


def test_only_objects_are_read_as_documents(spark):
    """Made-up elements: text that looks like an object, and an object that repeats a key, whose last value counts."""
    elements = ['"{\\"type\\":\\"passport\\"}"', "[1]", "null", '{"type":"payslip","type":"passport","status":7}']
    value = f'{{"application_id":"loan_1","documents":[{",".join(elements)}]}}'
    flat = messages.flat_layer(records(spark, value)).select("document_type", "document_status").collect()
    assert sorted(map(tuple, flat), key=str) == [("passport", "7"), (None, None), (None, None), (None, None)]


def test_half_percents_round_away_from_zero(spark):
    rates = spark.createDataFrame([(23, 160), (1, 800)], "part long, whole long").select(rounded_percent("part", "whole"))
    assert [r[0] for r in rates.collect()] == [14.38, 0.13]


def test_a_final_newline_is_not_part_of_a_number_or_id(spark):
    row = spark.createDataFrame([("12\n", "cust_12\n")], "amount string, customer string")
    assert row.select(parse_decimal("amount"), person_number("customer", "cust_")).first() == (None, None)


def test_offsets_survive_a_run_that_fails(spark, scratch_dir, monkeypatch):
    topic = records(spark, PASSPORT, PASSPORT)
    jobs.messages_offset_range_read(topic.where("offset = 0"), f"{scratch_dir}/state", f"{scratch_dir}/first")

    def fail(*_):
        raise OSError("made-up failure")

    monkeypatch.setattr(jobs, "write_parquet", fail)
    with pytest.raises(OSError):
        jobs.messages_offset_range_read(topic, f"{scratch_dir}/state", f"{scratch_dir}/second")
    assert jobs.load_offsets(spark, f"{scratch_dir}/state") == {0: 1}
