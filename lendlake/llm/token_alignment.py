"""Alignment of the tokens that two tokenizers make of the same text, and how often their tokens go together.

Side A is a byte-level BPE file, side B a sentencepiece model, which puts a space
before a text; A gets the same space. Both sides then cut the same bytes. As-of
merges, keyed by document, find for the start of every token the token of the
other side that covers it; the two directions together give every pair of tokens
that overlap. Where two of them end together, a group of tokens is complete and
the two tokens are linked.

Of two linked tokens the shorter one ends the other, so the vocabularies alone
decide which pairs of ids can ever be linked: fewer than there are bytes in both
vocabularies, times the few ids that share their bytes. Counts of links are kept
for these pairs only, and are small enough for every task at any size of corpus.

Odd input: null and empty texts, and texts whose tokens don't give back their
bytes (such as those with the sign U+2581, which side B takes for a space), have
no tokens and zero counts; repeated rows count each time; an empty table gives an
empty result; further columns are left out.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendlake.llm.tokens import BYTE_LEVEL_WORDS, byte_letters, merging, tokenizer_text

SPACE_SIGN = "▁"
# Bytes of text whose tokens are merged at once; a longer text is merged alone.
SLICE_BYTES = 1 << 20


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of every token of a byte-level BPE file, by id."""
    content, letters = json.loads(tokenizer_json), byte_letters()
    added = {token["id"]: token["content"].encode() for token in content["added_tokens"]}
    ids = content["model"]["vocab"].items()
    known = {at: bytes(map(letters.__getitem__, token)) for token, at in ids if at not in added} | added
    return [known.get(at, b"") for at in range(max(known) + 1)]


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece of a sentencepiece model, by id; control pieces have none."""

    def of(at: int) -> bytes:
        piece = pieces.id_to_piece(at)
        if pieces.is_control(at) or pieces.is_unknown(at):
            return b""
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(at) else piece.replace(SPACE_SIGN, " ").encode()

    return [of(at) for at in range(pieces.get_piece_size())]


def linkable_pairs(a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
    """All pairs of ids that can end together, as sorted ``a * len(b_tokens) + b``: one token's bytes end the other's."""
    a_ids, b_ids = defaultdict(list), defaultdict(list)
    for ids, tokens in ((a_ids, a_tokens), (b_ids, b_tokens)):
        for at, token in enumerate(tokens):
            ids[token].append(at)
    found = [a * len(b_tokens) + b for a, token in enumerate(a_tokens) for cut in range(len(token)) for b in b_ids.get(token[cut:], ())]
    found += [a * len(b_tokens) + b for b, token in enumerate(b_tokens) for cut in range(1, len(token)) for a in a_ids.get(token[cut:], ())]
    return np.array(sorted(found), np.int64)


def covering(starts: np.ndarray, docs: np.ndarray, other_starts: np.ndarray, other_docs: np.ndarray) -> np.ndarray:
    """For every token start, the place of the other side's token that covers it."""
    left = pd.DataFrame({"start": starts, "doc": docs})
    right = pd.DataFrame({"start": other_starts, "doc": other_docs, "place": np.arange(len(other_starts))})
    return pd.merge_asof(left, right, on="start", by="doc")["place"].to_numpy()


class Aligner:
    """Aligns the tokens of whole texts."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.a = merging(tokenizer_json, BYTE_LEVEL_WORDS)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.a_tokens, self.b_tokens = byte_level_tokens(tokenizer_json), piece_tokens(self.b)
        self.a_lengths, self.b_lengths = (np.array([len(token) for token in tokens]) for tokens in (self.a_tokens, self.b_tokens))
        self.pairs = linkable_pairs(self.a_tokens, self.b_tokens)
        # Ids as text, first those inside a group, then those that end their side of it.
        self.written = [b"%d%b" % (at, end) for ids, ends in ((self.a_tokens, b",|"), (self.b_tokens, b",;")) for end in (ends[:1], ends[1:]) for at in range(len(ids))]

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides for every text; none where the bytes of a side differ from the text's."""
        none = np.zeros(0, np.int64)
        a, b = [none] * len(texts), [none] * len(texts)
        filled = [at for at, text in enumerate(texts) if text]
        for at, pieces in zip(filled, self.b.encode([texts[at] for at in filled], num_threads=1), strict=True):
            spaced = " " + texts[at]
            if b"".join(map(self.b_tokens.__getitem__, pieces)) == spaced.encode():
                a[at] = self.a.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64)
                b[at] = np.array(pieces, np.int64)
        return a, b

    def __call__(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Columns of :func:`aligned_tokens` for a slice of texts."""
        a_ids, b_ids = self.tokens(texts)
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a_ids, b_ids))
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        a_docs, b_docs = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        a_starts, b_starts = a_ends - self.a_lengths[a], b_ends - self.b_lengths[b]

        over_a, over_b = covering(a_starts, a_docs, b_starts, b_docs), covering(b_starts, b_docs, a_starts, a_docs)
        partner = np.full(len(a), -1)
        ends_alike = b_ends[over_a] == a_ends
        partner[ends_alike] = over_a[ends_alike]
        ends_alike = a_ends[over_b] == b_ends
        partner[over_b[ends_alike]] = np.flatnonzero(ends_alike)
        a_last = np.flatnonzero(partner >= 0)
        b_last = partner[a_last]

        def per_text(docs: np.ndarray) -> np.ndarray:
            return np.bincount(docs, minlength=len(texts))

        n_groups = per_text(a_docs[a_last])
        twice = per_text(a_docs[b_starts[over_a] == a_starts])
        links = np.searchsorted(self.pairs, a[a_last] * len(self.b_tokens) + b[b_last]).astype(np.int32)
        return {
            "n_a": pa.array(n_a),
            "n_b": pa.array(n_b),
            "n_groups": pa.array(n_groups),
            "n_overlaps": pa.array(n_a + n_b - twice),
            "groups": pa.array(self.groups(a, b, a_last, b_last, n_a + n_b)),
            "links": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n_groups)]).astype(np.int32), links),
        }

    def groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The groups of every text as ``a1,a2|b1;a3|b2,b3``; tokens ``a_last`` and ``b_last`` end their groups."""
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)] = a
        order[np.arange(len(b)) + np.repeat(np.cumsum(a_sizes), b_sizes)] = b + 2 * len(self.a_tokens)
        ends = np.cumsum(a_sizes + b_sizes) - 1
        order[ends] += len(self.b_tokens)
        order[ends - b_sizes] += len(self.a_tokens)
        held, until = order.tolist(), np.cumsum(sizes).tolist()
        return [b"".join(map(self.written.__getitem__, held[start:end]))[:-1].decode() for start, end in zip([0, *until], until, strict=False)]


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The aligner of this worker process."""
    return Aligner(tokenizer_json, piece_model)


def slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Runs of texts of about :data:`SLICE_BYTES`, as start and end."""
    start = held = 0
    for at, text in enumerate(texts):
        held += len(text or "")
        if held >= SLICE_BYTES:
            yield start, at + 1
            start, held = at + 1, 0
    if start < len(texts):
        yield start, len(texts)


class TokenAlignment:
    """The tokens of a table of documents by two tokenizers, whose files lie in the folder TOKENIZER_DIR unless given."""

    def __init__(self, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None):
        self.tokenizer_json = tokenizer_text(byte_tokenizer, "byte_bpe_50k.json")
        with open(piece_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
            self.piece_model = file.read()

    def aligned(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``(doc_id, n_a, n_b, n_groups, n_overlaps, groups, links)`` per document.

        ``groups`` lists the ids of both sides, group by group; ``links`` holds
        the numbers of the linked pairs among all pairs that can be linked.
        """
        files = self.tokenizer_json, self.piece_model
        kind = docs.select(F.col(f"`{id_col}`")).schema[0].dataType.simpleString()

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            align = aligner(*files)
            for batch in batches:
                texts = batch.column(1).to_pylist()
                for start, end in slices(texts):
                    yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(start, end - start)} | align(texts[start:end]))

        schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_overlaps long, groups string, links array<int>"
        return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(run, schema)

    def link_counts(self, aligned: DataFrame) -> pd.DataFrame:
        """``(a, b, count)``: how often each pair of ids is linked in the whole table, for all pairs that can be.

        Tasks add up their own links first, so that each sends one row per pair at most.
        """
        align = aligner(self.tokenizer_json, self.piece_model)
        size = len(align.pairs)

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size, np.int64)
            for batch in batches:
                total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "links"])

        counts = aligned.select("links").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links")).toPandas()
        total = np.zeros(size, np.int64)
        total[counts["pair"]] = counts["links"]
        return pd.DataFrame({"a": align.pairs // len(align.b_tokens), "b": align.pairs % len(align.b_tokens), "count": total})

    def with_link_strength(self, aligned: DataFrame) -> DataFrame:
        """Adds ``n_best``, the links whose pair is the most frequent of its token of side B, and ``count_sum``, the sum of all links' counts.

        ``aligned`` is read twice, so it should be a stored table.
        """
        counts = self.link_counts(aligned)
        best = counts["count"] == counts.groupby("b")["count"].transform("max")
        shared = aligned.sparkSession.sparkContext.broadcast((counts["count"].to_numpy(), best.to_numpy(np.int64)))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                links = batch.column(batch.schema.get_field_index("links"))
                until = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
                held = links.flatten().to_numpy()
                for name, values in zip(("count_sum", "n_best"), shared.value, strict=True):
                    sums = np.concatenate([[0], np.cumsum(values[held])])[until]
                    batch = batch.append_column(name, pa.array(np.diff(sums)))
                yield batch

        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in aligned.schema)
        return aligned.mapInArrow(run, f"{columns}, count_sum long, n_best long")
