"""Helpers for jobs that rewrite the text column of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def pack_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(row, doc_id, text)``: the other columns travel inside ``row``, so no name can clash with a helper's."""
    others = [F.col(f"`{name}`") for name in docs.columns if name != text_col]
    return docs.select(
        F.struct(*others).alias("row"), F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text")
    )


def unpack_rows(packed: DataFrame, columns: Sequence[str], text_col: str) -> DataFrame:
    """The table that :func:`pack_rows` packed, in its column order, with the present ``text``."""
    return packed.select(*(F.col("text" if name == text_col else f"row.`{name}`").alias(name) for name in columns))


def byte_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; nulls are empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def schema_of(frame: DataFrame, *names: str) -> StructType:
    """The schema of some columns of ``frame``."""
    return frame.select(*names).schema
