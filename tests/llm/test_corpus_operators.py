"""Corpus operators against brute-force versions, on small tables with odd rows; all texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lendlake.llm import bpe, embedding_dedup, line_dedup, ngram_join, packing, pii, quality_model, quality_rules, samples, token_counts, tokens, tool_calls

SHARED = "This passage of more than forty characters is in many documents."
WORDS = ("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon").split()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(5)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "é" * 3000, 5: "Call +1 (361) 555-8283 or a.b@mail.example.com"}
    for at in range(6, 40):
        found[at] = " ".join(draw.choices(WORDS, k=draw.randint(5, 300))) + ("\n" + SHARED if at % 3 == 0 else "")
    for at in range(40, 60):
        words = (found[at - 30] or "").split(" ")
        words[draw.randrange(len(words))] = "changed"
        found[at] = " ".join(words)
    found[60] = found[10]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry the names that the operators use themselves."""
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return frame.withColumns({"row": F.lit("own"), "words": F.lit(7), "dropped": F.lit(None).cast("string")}).repartition(3)


def test_quality_counts(docs, texts):
    for row in quality_rules.quality_report(docs).collect():
        words = (texts[row.doc_id] or "").split()
        windows = [tuple(words[at : at + 8]) for at in range(len(words) - 7)]
        repeated = {k for at, w in enumerate(windows) if windows.count(w) > 1 for k in range(at, at + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert not (row.kept and row.base_failed)
    assert quality_rules.keep_good_documents(docs).columns == docs.columns


def kept_lines(texts):
    key = {at: {line.strip().lower() for line in (text or "").split("\n")} for at, text in texts.items()}
    common = {k: max(at for at in key if k in key[at]) for k in set().union(*key.values()) if len(k) >= 40 and sum(k in x for x in key.values()) >= 5}
    return {at: "\n".join(x for x in (text or "").split("\n") if common.get(x.strip().lower(), at) == at) for at, text in texts.items()}


def test_common_lines_go_and_come_back(spark, docs, texts):
    index = line_dedup.LineIndex(spark)
    index.insert(docs.where("doc_id < 20"))
    index.insert(docs.where("doc_id >= 20"))
    result = {r.doc_id: r.text for r in index.without_common_lines(docs).collect()}
    assert result == kept_lines(texts)
    index.delete(docs.where("doc_id >= 12").select("doc_id"))
    left = {at: text for at, text in texts.items() if at < 12}
    result = {r.doc_id: r.text for r in index.without_common_lines(docs.where("doc_id < 12")).collect()}
    assert result == kept_lines(left) and index.common_lines().isEmpty()
    assert line_dedup.drop_common_lines(docs).columns == docs.columns


def test_cuckoo_filter_forgets_only_what_is_deleted():
    keys = [os.urandom(16) for _ in range(5000)]
    held = line_dedup.CuckooFilter(keys)
    assert all(key in held for key in keys)
    for key in keys[:2500]:
        held.delete(key)
    assert all(key in held for key in keys[2500:]) and sum(key in held for key in keys[:2500]) < 25


def test_ngram_join_finds_every_link(docs, texts):
    sets = {}
    for at, text in texts.items():
        words = (text or "").lower().split()
        sets[at] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {at: at for at in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                near = sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
                if near and group[a] > group[b]:
                    group[a], changed = group[b], True
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copy_components(docs).collect()}
    assert found == {at: (len(sets[at]), group[at]) for at in texts}
    assert len(set(group.values())) < len(group) - 5
    assert ngram_join.near_copy_components(docs.limit(0)).isEmpty()


def test_documents_without_an_id_pass_the_near_copy_stage(spark):
    text = " ".join(WORDS)
    rows = [(1, text), (2, text), (None, text), (None, "another text"), (None, None)]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[2:]], key=str)


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(1)
    for size in [*range(4, 60), 200, 999]:
        for percent in (80, 85):
            base = draw.integers(0, 2**64, size, np.uint64)
            drop = draw.integers(0, size * (100 - percent) // 100 + 1)
            a, b = np.unique(base), np.unique(base[drop:])
            if not np.array_equal(a, b):
                assert np.intersect1d(ngram_join.signatures(a, percent), ngram_join.signatures(b, percent)).size, (size, percent, drop)


def test_packing_places_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_str(tokens.tokenizer_text(None, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs).toPandas()
    for at, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[at] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(own["ids"]) == ids and zlib.crc32(ids) and set(own["doc_tokens"]) == {len(ids) // 4}
    assert set(pieces["doc_id"]) == set(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own["offset"]) == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048


def test_chunked_encoding_equals_the_tokenizer(docs, texts):
    tokenizer = Tokenizer.from_str(tokens.tokenizer_text(None, "word_bpe_49k.json"))
    for row in bpe.encode_documents(docs).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_fast_encoders_equal_their_tokenizers():
    draw = random.Random(5)
    letters = [*" \n\t.,'|sStdmlrve<>/w&*ABéÉßIİΣσ1²\u0301\x00\x1c日🙂", "<|endoftext|>", "</w>", "  ", "ing"]
    texts = ["", "a" * 50_000, " " * 50_000, *("".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(4000))]
    for name, encoder in (("byte_bpe_50k.json", tokens.ByteBpe), ("word_bpe_49k.json", bpe.ChunkEncoder)):
        vocabulary = tokens.tokenizer_text(None, name)
        encode, tokenizer = encoder(vocabulary).encode, Tokenizer.from_str(vocabulary)
        for text in texts:
            ids = encode(text.encode() if encoder is bpe.ChunkEncoder else text)
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_token_trees_follow_edits():
    vocabulary, draw = tokens.tokenizer_text(None, "byte_bpe_50k.json"), random.Random(3)
    encoder, tokenizer = tokens.ByteBpe(vocabulary), Tokenizer.from_str(vocabulary)
    letters = [" ", " ", "\n", "a", "bc", ".", "\t", "'s", "1", "é"]
    for _ in range(500):
        text = "".join(draw.choices(letters, k=draw.randint(0, 30)))
        tree = token_counts.TokenTree(encoder, text)
        for _ in range(3):
            start = draw.randint(0, len(text))
            end, new = draw.randint(start, len(text)), "".join(draw.choices(letters, k=draw.randint(0, 4)))
            text = text[:start] + new + text[end:]
            tree.replace(start, end, new)
            assert tree.total == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_personal_data_is_found_and_replaced(docs):
    text = "Call +1 (361) 555-8283 or a.b@mail.example.com, host 10.0.0.300 or 10.0.0.30, card 4111 1111 1111 1111"
    kinds = [(pii.KINDS[s.kind], text[s.start : s.end]) for s in sorted(pii.exact_spans(text))]
    assert kinds == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (361) 555-8283")]
    clean = pii.redact(docs)
    assert clean.columns == docs.columns and clean.where("doc_id = 5").first()["text"] == "Call [phone] or [email]"
    assert clean.count() == docs.count()


def test_card_numbers_are_found_beside_other_digits():
    """The card numbers are made up for the test."""
    detector, card = pii.Detector({}, {}), "4111 1111 1111 1111"
    for text in (f"{card} 123", f"{card} 12/27", f"77 {card}", f"{card} {card}", "4111111111111111 5500005555555559", f"{card} " + "7 " * 400):
        clean = pii.redacted(text, detector.spans(text))
        assert clean.startswith(("[card]", "77 [card]")) and "1111" not in clean and "5555" not in clean, text
    numbers = " ".join(str(at) for at in range(10, 99))
    assert not detector.spans(numbers) and any(span.kind == 2 for span in pii.candidates(numbers))


def test_phone_numbers_without_a_plus_sign_are_found(spark):
    """The phone numbers are made up for the test."""
    draw, rows = random.Random(4), []
    for at in range(600):
        area, line = draw.randint(200, 999), draw.randint(1000, 9999)
        other = draw.choice([f"on 20{at % 90 + 10}-0{at % 9 + 1}-1{at % 10}", f"worth {at % 90 + 10} {area} {draw.randint(100, 999)}", f"order {area}{line}{area}"])
        rows.append((at, f"alpha {'+1 ' if at % 3 == 0 else ''}({area}) 555-{line} beta {other} gamma"))
    detector = pii.fit_detector(spark.createDataFrame(rows, "doc_id long, text string"))
    for text in ("Call (361) 555-8283 now", "alpha (361) 555-8283 beta", "tel 361-555-8283"):
        assert "8283" not in pii.redacted(text, detector.spans(text)), text
    for text in ("on 2024-03-14 we met", "worth 12 345 678 in all", "order 3615558283 came"):
        assert not detector.spans(text), text


def test_samples_come_from_the_whole_table(spark):
    """The phone numbers are made up for the test."""
    table = spark.range(0, 12_000, numPartitions=3).selectExpr("id AS doc_id", "if(id < 8000, 'alpha 10.0.0.30', concat('alpha +1 (361) 555-', 1000 + id % 9000)) AS text")
    drawn = [r.doc_id for r in samples.hashed_sample(table, ["doc_id"], 900).collect()]
    assert len(set(drawn)) == 900 and 200 < sum(at >= 8000 for at in drawn) < 400
    assert drawn == [r.doc_id for r in samples.hashed_sample(table.repartition(7), ["doc_id"], 900).collect()]
    assert samples.hashed_sample(table, ["doc_id"], 20_000).count() == 12_000 and samples.hashed_sample(table.limit(0), ["doc_id"], 9).isEmpty()
    assert 3 in pii.fit_detector(table).trees


def test_rare_personal_data_is_learned_from_the_whole_table(spark):
    """The phone numbers are made up for the test: 12 in 30,000 documents."""
    text = "if(id % 2500 = 7, concat('alpha +1 (361) 555-', 1000 + id % 9000), concat('order ', id, ' of 2024-03-14'))"
    table = spark.range(30_000).selectExpr("id AS doc_id", f"{text} AS text")
    detector = pii.fit_detector(table)
    assert [(s.kind, s.end) for s in detector.spans("alpha (361) 555-8283")] == [(3, 20)] and not detector.spans("order 77 of 2024-03-14")
    counts = pii.count_formats(table.repartition(3)).where("kind = 3 AND label = 0").agg({"rows": "sum"}).first()[0]
    assert counts == 30_000 - 12


def test_quality_model_learns_from_labels_stored_by_class(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "SAMPLE_ROWS", 100)
    table = spark.createDataFrame([(at, "### &&& " * 30 if at < 300 else " ".join(WORDS), int(at >= 300)) for at in range(600)], "doc_id long, text string, quality int").coalesce(1)
    scored = quality_model.scored_documents(table.drop("quality"), table.drop("text")).join(table, "doc_id")
    assert scored.where("predicted != quality").isEmpty()


def test_similar_vectors_match_brute_force(spark):
    draw = np.random.default_rng(7)
    base = draw.normal(size=(60, 24))
    x = np.concatenate([base, base[:20] + 0.05 * draw.normal(size=(20, 24)), base[:3]])
    rows = [(at, v.tolist()) for at, v in enumerate(x)] + [(90, None), (91, [0.0] * 24), (92, [float("nan")] * 24), (93, [1.0, None]), (94, [])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in embedding_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows) and all(found[at].n_links == 0 and found[at].kept for at in range(90, 95))
    assert sum(found[at].n_links for at in range(len(x))) >= 0.95 * (near.sum() - len(x))
    assert all(found[at].component_id == at - 80 for at in range(80, 83))


def test_quality_model_learns_on_held_in_rows_only(spark):
    rows = [(at, "### &&& " * 30 if at % 4 == 0 else " ".join(WORDS[at % 7 :]) * 3, int(at % 4 != 0)) for at in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_model.scored_documents(table.drop("quality"), table.drop("text")).join(table, "doc_id").toPandas()
    assert (scored["predicted"] == scored["quality"])[scored["held_out"]].all() and scored["held_out"].any()
    alone = quality_model.scored_documents(table.drop("quality"), table.drop("text").limit(0))
    assert {r.score for r in alone.collect()} == {0.5}


def test_tool_calls_are_linked_and_ordered(spark):
    call = [("c1", "count", '{"words": 3}')]
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "tool", "early", None, "c1"),
        (1, 2, "assistant", None, call, None),
        (1, 3, "tool", "lost", None, None),
        (2, 0, "assistant", "x", [("c1", "count", '{"words": "3"}'), ("c2", "count", "{"), ("c3", "other", "{}"), (None, "count", "{}")], None),
    ]
    schema = "conv_id long, turn long, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
    lines = tool_calls.link_tool_calls(spark.createDataFrame(rows, schema), {"count": {"words": ("integer", True)}})
    order = ["conv_id", "order_turn", "order_call", "order_step", "turn"]
    assert [(r.turn, r.status) for r in lines.where("conv_id = 1").orderBy(*order).collect()] == [(0, None), (2, None), (2, "ok"), (1, "ok"), (3, "no_call")]
    assert [r.status for r in lines.where("conv_id = 2").orderBy(*order).collect()] == [None, "mistyped_argument", "malformed_arguments", "unknown_tool", "missing_argument"]
