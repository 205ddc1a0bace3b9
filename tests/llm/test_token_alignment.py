"""Token alignment against a comparison of all token pairs; the texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lendlake.llm import token_alignment

TEXTS = [
    "The children's 3rd café, naïve façade… and 12345 more!", "  two  spaces\n\n\ttabs and\r\nlines ", None, "", " ", "a▁b", "<s> <|endoftext|> <0x41>",
    "日本語のテキスト 👩‍👩‍👧 mixed", "The children's 3rd café, naïve façade… and 12345 more!", "﻿mark", "x" * 300, "token " * 40,
]


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    names = token_alignment.byte_level_tokens(a.to_str()), token_alignment.piece_tokens(b)
    return lambda text: (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)), names


def ranges(ids: list[int], names: list[bytes]) -> list[tuple[int, int]]:
    found, at = [], 0
    for token in ids:
        found.append((at, at + len(names[token])))
        at = found[-1][1]
    return found


def brute_force(sides, texts: list[str | None]) -> list[tuple]:
    encode, names = sides
    docs = []
    for text in texts:
        a, b = encode(text) if text else ([], [])
        if any(b"".join(named[token] for token in ids) != (" " + (text or "")).encode() for ids, named in zip((a, b), names, strict=True)):
            a, b = [], []
        in_a, in_b = ranges(a, names[0]), ranges(b, names[1])
        links = [(x, y) for x, (_, end) in zip(a, in_a, strict=True) for y, (_, other) in zip(b, in_b, strict=True) if end == other]
        overlaps = sum(start < other_end and other < end for start, end in in_a for other, other_end in in_b)
        groups, last = [], 0
        for cut in sorted({end for _, end in in_a} & {end for _, end in in_b}):
            groups.append("|".join(",".join(str(token) for token, (_, end) in zip(ids, held, strict=True) if last < end <= cut) for ids, held in ((a, in_a), (b, in_b))))
            last = cut
        docs.append((len(a), len(b), len(groups), overlaps, ";".join(groups), links))
    counts = Counter(link for doc in docs for link in doc[-1])
    best = Counter()
    for (_, y), count in counts.items():
        best[y] = max(best[y], count)
    return [(*doc[:-1], len(doc[-1]), sum(map(counts.__getitem__, doc[-1])), sum(counts[link] == best[link[1]] for link in doc[-1])) for doc in docs]


def test_every_text_equals_comparing_all_pairs(spark, sides, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 100)
    rows = [(at, text, 1) for at, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links int").repartition(3)
    alignment = token_alignment.TokenAlignment()
    found = alignment.with_link_strength(alignment.aligned(docs)).orderBy("doc_id").collect()
    got = [(row.n_a, row.n_b, row.n_groups, row.n_overlaps, row.groups, len(row.links), row.count_sum, row.n_best) for row in found]
    assert got == brute_force(sides, TEXTS)


def test_long_unbroken_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "ab" * 250_000), (2, "word " * 200_000)], "doc_id long, text string")
    alignment = token_alignment.TokenAlignment()
    assert all(row.n_groups for row in alignment.aligned(docs).select("n_groups").collect())
    assert alignment.with_link_strength(alignment.aligned(docs.limit(0))).isEmpty()


def test_query_digests_the_groups(spark, sides, scratch_dir):
    from lendlake.llm.queries import aligned_tokens

    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {row.doc_id: row for row in aligned_tokens(spark, scratch_dir).collect()}
    for doc_id, doc in enumerate(brute_force(sides, TEXTS)):
        assert found[doc_id].groups_sha256 == (hashlib.sha256(doc[4].encode()).hexdigest() if doc[4] else "")
        assert found[doc_id].n_links == doc[5]
