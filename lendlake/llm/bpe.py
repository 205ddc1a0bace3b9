"""BPE encoding and decoding that encodes passages shared by documents once.

A rolling hash over the bytes cuts texts into chunks at places that depend on
the passage alone, so a passage gives the same chunks wherever it stands. Each
worker process remembers the chunks it has encoded, and the words in them. A cut can fall inside a
word, and then the ids around it are not those of the whole text: every join
is repaired by encoding anew from the last space before it to the first space
after it. The tokenizer drops white space before it merges, so at a space both
sides agree exactly with the encoding of the whole text. These tokenizers
decode to their tokens, parted by single spaces.

Memory is bounded: chunks and words are forgotten when their store is full.
Odd input: a null or empty text has no ids and decodes to an empty text; an
empty table gives an empty result; texts of any length, also without spaces,
and tables with extra columns are fine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.text import byte_texts
from lendlake.llm.tokens import LowerCaseWordIds, tokenizer_text

# A place in 256 is a cut, so chunks have some 256 bytes on average.
CUT_BITS = 8
MAX_CHUNKS = 100_000


def chunk_ends(text: bytes) -> list[int]:
    """Ends of the chunks of a text; cuts never fall inside a character."""
    if len(text) < 16:
        return [len(text)]
    windows = np.ndarray((len(text) - 8,), "<u8", text, strides=(1,))
    hashes = windows * np.uint64(0x9E3779B97F4A7C15)
    ends = np.flatnonzero(hashes >> np.uint64(64 - CUT_BITS) == 0) + 8
    starts_character = np.frombuffer(text, np.uint8)[ends] & 0xC0 != 0x80
    return [*ends[starts_character].tolist(), len(text)]


class ChunkEncoder:
    """Encodes whole texts with a tokenizer that splits words at white space; ids are little-endian 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        self.words = LowerCaseWordIds(tokenizer_json)
        self.chunks: dict[bytes, tuple[str, bytes, str]] = {}

    def _learn(self, chunks: list[bytes]) -> None:
        """Remembers, of every chunk with a space, the broken word at its start, the ids of what follows, and the broken word at its end."""
        if len(self.chunks) >= MAX_CHUNKS:
            self.chunks.clear()
        new = {chunk: chunk.decode("utf-8", "replace").split(" ") for chunk in chunks if chunk not in self.chunks and b" " in chunk}
        self.words.learn(chain.from_iterable(words[1:-1] for words in new.values()))
        for chunk, (head, *whole, tail) in new.items():
            self.chunks[chunk] = (head, b"".join(map(self.words.__getitem__, whole)), tail)

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        text = text.replace(b"\n", b" ")
        ends = chunk_ends(text)
        chunks = [text[start:end] for start, end in zip([0, *ends], ends, strict=False)]
        self._learn(chunks)
        parts: list[str | bytes] = []
        broken = ""
        for chunk in chunks:
            if b" " not in chunk:
                broken += chunk.decode("utf-8", "replace")
                continue
            head, middle, tail = self.chunks[chunk]
            parts += [broken + head, middle]
            broken = tail
        parts.append(broken)
        self.words.learn(part for part in parts if isinstance(part, str))
        return b"".join([self.words[part] if isinstance(part, str) else part for part in parts])


@lru_cache(maxsize=1)
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of this worker process, which keeps its chunks from task to task."""
    return ChunkEncoder(tokenizer_json)


def token_texts(tokenizer_json: str) -> np.ndarray:
    """The text of every id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    return np.array([tokenizer.id_to_token(at) or "" for at in range(tokenizer.get_vocab_size())], object)


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None
) -> DataFrame:
    """``(doc_id, ids, decoded)``: the token ids of every text and the text that they decode to.

    ``tokenizer`` is the path of a BPE file with word ends that drops white
    space; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer, "word_bpe_49k.json"))
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = chunk_encoder(vocabulary.value), pa.array(token_texts(vocabulary.value), pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                found = [encoder.encode(text) for text in byte_texts(rows.column(1))]
                ends = pa.array(np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32))
                ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
                decoded = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(ids)), " ")
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(ends, ids), decoded], ["doc_id", "ids", "decoded"]
                )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
