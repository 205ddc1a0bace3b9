"""The corpus jobs as functions of (session, data root); each reads its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import (
    bpe,
    embedding_dedup,
    filter_audit,
    language_id,
    line_dedup,
    ngram_join,
    packing,
    pii,
    quality_model,
    quality_rules,
    token_alignment,
    token_counts,
)
from lendlake.llm.components import written
from lendlake.session import run_dir


def _table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_root}/{name}.parquet")


def document_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """Word, symbol and repetition counts per document, and whether the rule cascade keeps it."""
    return quality_rules.quality_report(_table(spark, data_root, "documents"))


def documents_without_common_lines(spark: SparkSession, data_root: str) -> DataFrame:
    """Line counts and a digest of the text left per document once lines shared by many documents are dropped."""
    docs = _table(spark, data_root, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex(spark)
    index.insert(docs)
    left = index.without_common_lines(docs)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, data_root, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Token count per document with digests of its token ids and of the text they decode to."""
    encoded = bpe.encode_documents(_table(spark, data_root, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Groups of documents linked by sharing at least 85 % of their four-word shingles."""
    return ngram_join.near_copy_components(_table(spark, data_root, "documents"), words=4, percent=85)


def personal_data(spark: SparkSession, data_root: str) -> DataFrame:
    """Counts of exact personal-data spans per document, a digest of them, and all spans found."""
    found = pii.detect(_table(spark, data_root, "documents"))

    def listed(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed("exact"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def similar_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """Vectors with a cosine of at least 0.95 to another, their groups, and the one kept of each group."""
    return embedding_dedup.similar_vectors(_table(spark, data_root, "embeddings"))


def document_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Chance that each document is of good quality, learned from the labelled ones."""
    return quality_model.scored_documents(_table(spark, data_root, "documents"), _table(spark, data_root, "labels"))


def token_counts_after_redaction(spark: SparkSession, data_root: str) -> DataFrame:
    """Tokens per document before and after its exact personal data is replaced."""
    return token_counts.edited_token_counts(pii.redaction_edits(_table(spark, data_root, "documents")))


def filter_orders(spark: SparkSession, data_root: str) -> DataFrame:
    """What five text filters remove per source, in every order they can be applied in."""
    failures = filter_audit.text_failures(_table(spark, data_root, "documents"), _table(spark, data_root, "labels"))
    return filter_audit.audit_orders(failures, list(filter_audit.TEXT_FILTERS))


def aligned_tokens(spark: SparkSession, data_root: str) -> DataFrame:
    """Groups and links between the tokens of two tokenizers per document, and how common those links are in the corpus."""
    alignment = token_alignment.TokenAlignment()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = alignment.aligned(_table(spark, data_root, "documents")).withColumn("groups", digest)
    strength = alignment.with_link_strength(written(aligned, run_dir(spark, "token-alignment"), "aligned"))
    n_links = F.size("links").cast("long").alias("n_links")
    return strength.select(
        "doc_id", "n_a", "n_b", "n_groups", n_links, "n_best", "count_sum", F.col("groups").alias("groups_sha256"), "n_overlaps"
    )


def document_languages(spark: SparkSession, data_root: str) -> DataFrame:
    """The language of each document by compression, learned from four fifths of those whose language is known."""
    docs = _table(spark, data_root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.predicted_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "is_certain")
