"""Languages by compression: accuracy on held-out documents, and odd texts that are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lendlake.llm import language_id, queries
from lendlake.llm.samples import hashed_sample_per_group
from tests.conftest import data_dir


def test_held_out_documents(spark):
    root = os.path.join(data_dir(), "sf0.01")
    found = queries.document_languages(spark, root)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    assert found.count() == docs.count()
    judged = found.where("held_out").join(docs, "doc_id").where("lang IS NOT NULL")
    right, certain_right = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.expr("CASE WHEN is_certain THEN int(lang = lang_pred) END"))).first()
    assert right > 0.97 and certain_right > 0.97


def test_odd_texts(spark):
    rows = [(1, "the cat and the other one", "en"), (2, "der hund und die andere", "de"), (3, None, "xx"), (4, "12 + 3", "en"), (5, "the cat and another one", None)]
    docs = spark.createDataFrame([(*row, 0.5, "y") for row in rows], "doc_id long, text string, lang string, score double, lang_pred string")
    model = language_id.learn_languages(docs)
    assert sorted(model.languages) == ["de", "en"]
    asked = docs.unionByName(docs.where("doc_id = 1").withColumn("text", F.repeat(F.lit("und der "), 400_000)))
    found = sorted(map(tuple, language_id.predicted_languages(asked, model).select("doc_id", "lang_pred").collect()))
    assert found == [(1, "de"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "en")]
    assert all(0 <= row.score <= 1 for row in language_id.predicted_languages(asked, model).collect())


def test_nothing_to_learn_from_and_nothing_to_judge(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs)
    assert [tuple(row) for row in language_id.predicted_languages(docs, model).collect()] == [(1, "und", 0.0, False)]
    assert language_id.predicted_languages(docs.limit(0), model).isEmpty()


def test_sample_takes_the_same_rows_of_every_group(spark):
    rows = [(at, "big" if at % 50 else "small") for at in range(2000)] + [(7, "big")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string")
    found = [hashed_sample_per_group(frame.repartition(parts), ["doc_id"], "lang", 60).collect() for parts in (1, 7)]
    assert found[0] == found[1]
    assert [sum(row.lang == lang for row in found[0]) for lang in ("big", "small")] == [60, 40]
