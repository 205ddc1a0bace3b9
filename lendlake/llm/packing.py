"""Packing of tokenised documents into fixed-length training sequences.

Best-fit decreasing: documents longer than a sequence are first cut into full
windows; then the pieces go, longest first, each into the open window with the
least room that still holds it. A segment tree over the remaining room finds
that window. At the end the emptiest windows are taken apart and their pieces
cut to fill the room left elsewhere, so that padding stays small even for
inputs of few documents.

Each task packs its own documents, at most :data:`TOKENS_AT_ONCE` tokens at a
time, so memory is bounded and nothing is shuffled. A repeated task gives the
same sequences.

Odd input: a null or empty text gives a piece with only the end token; an
empty table gives an empty result; texts of any length, repeated rows and extra
columns are fine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.text import byte_texts
from lendlake.llm.tokens import byte_bpe, tokenizer_text

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
TOKENS_AT_ONCE = 1 << 25


class RoomTree:
    """Open windows by remaining room: a segment tree whose nodes count the windows below them."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        """Opens a window with so much room."""
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Removes and returns (window, room) with the least room of at least ``least``; None if there is none."""
        node = least + self.leaves
        if not self.counts[node]:
            while node and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if not node:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def pack(lengths: list[int], size: int) -> list[tuple[int, int, int, int]]:
    """Pieces ``(document, start, length, window)`` of documents of these lengths, window by window in order."""
    pieces, rest, used = [], [], 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - size + 1, size):
            pieces.append((doc, start, size, used))
            used += 1
        if length % size:
            rest.append((length % size, doc, length - length % size))
    rest.sort(key=lambda piece: (-piece[0], piece[1]))
    tree, first = RoomTree(size), used
    held: list[list[tuple[int, int, int]]] = []
    rooms: list[int] = []
    for length, doc, start in rest:
        window, room = tree.take(length) or (len(held), size)
        if window == len(held):
            held.append([])
            rooms.append(size)
        held[window].append((doc, start, length))
        rooms[window] = room - length
        if rooms[window]:
            tree.put(window, rooms[window])
    order = sorted(range(len(held)), key=lambda window: (rooms[window], window))
    spare = sum(rooms)
    while order and spare - rooms[order[-1]] >= size - rooms[order[-1]]:
        emptiest = order.pop()
        spare -= size
        loose = held[emptiest]
        for window in reversed(order):
            while loose and rooms[window]:
                doc, start, length = loose.pop()
                cut = min(length, rooms[window])
                held[window].append((doc, start, cut))
                rooms[window] -= cut
                if cut < length:
                    loose.append((doc, start + cut, length - cut))
            if not loose:
                break
        order.sort(key=lambda window: (rooms[window], window))
    for at, window in enumerate(sorted(order)):
        pieces += [(doc, start, length, first + at) for doc, start, length in held[window]]
    return pieces


PIECES = "{id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    ``ids`` are little-endian unsigned 32-bit integers; every document ends
    with id 1. ``tokenizer`` is the path of a byte-level BPE file; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer, "byte_bpe_50k.json"))
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))

    def packed(ids: list, tokens: list[bytes], first: int) -> pa.RecordBatch:
        pieces = pack([len(t) // 4 for t in tokens], size)
        offsets, filled = [], {}
        for _, _, length, window in pieces:
            offsets.append(filled.get(window, 0))
            filled[window] = offsets[-1] + length
        docs_at, starts, lengths, windows = (np.array(column, np.int64) for column in zip(*pieces, strict=True))
        parts = [tokens[doc][4 * start : 4 * (start + length)] for doc, start, length, _ in pieces]
        totals = np.array([len(t) // 4 for t in tokens], np.int64)
        columns = [starts, lengths, pa.array(parts, pa.binary()), totals[docs_at], windows + first, np.array(offsets, np.int64)]
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids).take(pa.array(docs_at)), *map(pa.array, columns)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_bpe(vocabulary.value), END_TOKEN.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for batch in batches:
            start = 0
            for at, text in enumerate(byte_texts(batch.column(1))):
                tokens.append(encoder.encode(text.decode("utf-8", "replace")) + end)
                held += len(tokens[-1]) // 4
                if held >= TOKENS_AT_ONCE:
                    found = packed([*ids, batch.column(0).slice(start, at + 1 - start)], tokens, sequence)
                    yield found
                    sequence = found.column(5)[found.num_rows - 1].as_py() + 1
                    ids, tokens, held, start = [], [], 0, at + 1
            ids.append(batch.column(0).slice(start))
        if tokens:
            yield packed(ids, tokens, sequence)

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, PIECES.format(id=f"doc_id {kind}"))
