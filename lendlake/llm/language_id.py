"""Language of a text by compression: the language whose dictionary makes it smallest.

For every language a raw-content dictionary is filled with text of labelled
documents. zstandard finds words and word parts of a text in the dictionary of
its own language more often, so it needs fewer bytes there. Long texts are
compressed piece by piece, each piece with the whole dictionary, so that their
later parts count as much as the first ones. Only letters take part: A-Z in
lower case, all other ASCII characters as spaces.

The languages are learned from a bounded sample: of each, the ``SAMPLE_DOCUMENTS``
documents with the smallest hash of their id, each with its first ``EXCERPT``
characters. Every text is then judged whole.

A text whose two smallest sizes lie close together is not reliable;
``is_certain`` says whether the margin is wide enough. Odd input: texts that are
null or hold no letter, and all texts if no language was learned, are ``und`` with
score 0; equal sizes go to the language with more labelled documents; repeated
rows are judged each; an empty table gives an empty result; further columns are
left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.samples import hashed_sample_per_group

SAMPLE_DOCUMENTS = 200
EXCERPT = 2000
DICTIONARY_BYTES = 1 << 14
PIECE_BYTES = 1 << 13
# Put before every piece: zstandard stores what it can hardly shrink as it is, which would make short texts equal in all languages.
PAD = b" " * 128
MARGIN = 0.02
UNKNOWN = "und"

LETTER = re.compile(r"[^\W\d_]")
TO_LETTERS = bytes(byte if byte >= 128 or chr(byte).islower() else ord(chr(byte).lower()) if chr(byte).isupper() else 32 for byte in range(256))


def letters_of(text: str) -> bytes:
    """The words of a text in UTF-8, parted by single spaces."""
    return b" ".join(text.encode().translate(TO_LETTERS).split())


class LanguageModel:
    """Compressors by language, from the dictionary that each has; the first language wins a tie."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.dictionaries, self.languages = dictionaries, list(dictionaries)
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=15, chain_log=16, search_log=5, min_match=4, target_length=16, strategy=zstandard.STRATEGY_LAZY,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self.compressors = []
        for language in self.languages:
            held = zstandard.ZstdCompressionDict(dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=held, compression_params=settings))

    def sizes(self, text: str) -> np.ndarray:
        """Compressed bytes of a text by language."""
        letters = letters_of(text)
        pieces = [letters[start : start + PIECE_BYTES] for start in range(0, len(letters), PIECE_BYTES)]
        return np.array([sum(len(compressor.compress(PAD + piece)) for piece in pieces) for compressor in self.compressors])

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, score, certain)``; the score weighs a language down by half for every bit it needs more than the best."""
        if not self.languages or not text or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        sizes = self.sizes(text)
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        certain = not len(others) or bool(others.min() - sizes[best] > MARGIN * sizes[best])
        return self.languages[best], float(1 / np.exp2(8.0 * (sizes[best] - sizes)).sum()), certain


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of all languages that the rows of ``labelled`` name."""
    named = labelled.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{lang_col}`").alias("lang"), F.substring(F.col(f"`{text_col}`"), 1, EXCERPT).alias("text")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = named.groupBy("lang").agg(F.count(F.lit(1)).alias("documents")).orderBy(F.desc("documents"), "lang")
    texts: dict[str, list[bytes]] = {row.lang: [] for row in sizes.collect()}
    for row in hashed_sample_per_group(named, ["doc_id"], "lang", SAMPLE_DOCUMENTS).collect():
        texts[row.lang].append(letters_of(row.text))
    return LanguageModel({lang: b" ".join(held)[:DICTIONARY_BYTES] for lang, held in texts.items()})


def predicted_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, is_certain)`` of every text."""
    kind = docs.select(F.col(f"`{id_col}`")).schema[0].dataType.simpleString()
    dictionaries = model.dictionaries

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = LanguageModel(dictionaries).judge
        for batch in batches:
            found = [judge(text) for text in batch.column(1).to_pylist()]
            columns = [pa.array([row[at] for row in found], type) for at, type in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "is_certain"])

    chosen = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    return chosen.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, is_certain boolean")
