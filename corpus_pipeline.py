"""Cleans a table of documents and packs it into training sequences, stage by stage.

Each stage takes (session, documents, data root) and returns a table; its
output is written as Parquet and read back as the next stage's documents. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import line_dedup, ngram_join, packing, pii, quality_rules
from lendlake.llm.components import written
from lendlake.session import run_dir


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with the text, where the table has that column."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drops the documents that a quality rule rejects."""
    return quality_rules.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drops lines that many documents share, except where they stand last."""
    return _with_length(line_dedup.drop_common_lines(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Keeps one document of each group of near copies, that with the smallest id; documents without an id stay as they are."""
    groups = ngram_join.near_copy_components(docs.where("doc_id IS NOT NULL"))
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return kept.unionByName(docs.where("doc_id IS NULL"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return _with_length(pii.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of equal length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near copies", keep_one_copy),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """All stages over the ``documents`` table of a data root; returns the packed pieces."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_root), folder, name.replace(" ", "-"))
    return docs
