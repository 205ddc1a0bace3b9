"""Filter orders against applying the filters one by one; all rows are made up."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from lendlake.llm import filter_audit


def fails(name: str, doc: tuple, docs: list[tuple]) -> bool:
    doc_id, text, _ = doc
    text = text or ""
    words = [word for word in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if word]
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs),
    }[name]


def brute_force(docs: list[tuple], good: set, toxic: set) -> dict[tuple, tuple]:
    failed = [(doc, {name for name in "ABCDE" if fails(name, doc, docs)}) for doc in docs]
    steps, shapley = {}, Counter()
    for part in {source or "" for _, _, source in docs}:
        held = [(doc[0], names) for doc, names in failed if (doc[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = held
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, names in left if name in names]
                redundant = sum(name in names for _, names in held) - len(removed)
                left = [(doc_id, names) for doc_id, names in left if name not in names]
                alone = sum(names == {name} for _, names in held)
                steps[part, order, step] = (len(left), len(removed), redundant, alone, sum(d in good for d in removed), sum(d in toxic for d in removed))
                shapley[part, name] += len(removed)
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in steps.items()}


def test_every_order_equals_filtering_step_by_step(spark):
    varied = " ".join(f"wörd{n}" for n in range(60))
    texts = [None, "", "A few Words", varied, varied, varied + " #", "word " * 80, "WORD " * 80, varied.upper(), varied + "\x85" + " x", "a\vb\fc " * 30]
    docs = [(at, text, [None, "", "web", "Web"][at % 4]) for at, text in enumerate(texts * 3)] + [(3, varied, "web"), (None, varied, "web")]
    labels = [(at, at % 2, at % 3 % 2) for at in range(0, 30, 2)] + [(5, 1, None), (5, 0, 1), (None, 1, 1), (999, 1, 1)]
    frame = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "doc_id long, text string, source string, mask int, part string").repartition(5)
    failures = filter_audit.text_failures(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = filter_audit.audit_orders(failures, list(filter_audit.TEXT_FILTERS)).collect()
    good, toxic = ({row[0] for row in labels if row[at] == 1 and row[0] is not None} for at in (1, 2))
    expected = brute_force(docs, good, toxic)
    assert len(found) == len(expected)
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == expected


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.text_failures(docs, labels), "ABCDE").isEmpty()


def test_edges_carry_all_orders():
    for count in range(1, 7):
        orders = len(list(permutations(range(count))))
        edges = filter_audit.lattice_edges(count)
        assert all(sum(weight for _, added, weight in edges if added == name) == orders for name in range(count))
