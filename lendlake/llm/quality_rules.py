"""Rule-based quality filter: a short-circuit cascade ordered by rejection per cost.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A document is dropped as soon as one rule
rejects it. :func:`order_rules` measures on a bounded sample how often each
rule rejects and what it costs, and puts the rules that reject most per second
first, so an expensive rule only sees documents that the cheap ones left.
The order never changes which documents are kept. Everything is a column
expression: no Python runs on the executors.

Odd input: a null text counts as an empty one (no words, so it is rejected);
an empty table gives an empty result; the length of a text is not limited;
extra columns pass through :func:`keep_good_documents` untouched.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
BREAK_CHARACTERS = " \t\n\x0b\x0c\r"
WINDOW_WORDS = 8
SAMPLE_ROWS = 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for null and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BREAK_CHARACTERS))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, WORD_BREAK)))


def symbol_count(text: Column) -> Column:
    """Characters of ``#*$%&|<>`` in the text."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", "")).cast("long")


def shout_count(text: Column) -> Column:
    """Exclamation marks in the text."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^!]+", "")).cast("long")


def written_lines(text: Column) -> Column:
    """Lines that hold a word."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.filter(lines, lambda line: F.btrim(line, F.lit(BREAK_CHARACTERS)) != "")


def duplicate_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    return let(written_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_word_count(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more, first occurrences included.

    Windows are compared by 64-bit hash within one text. Texts without a
    repeated window stop after one hash-set pass; the others sort their
    windows, so the cost stays near-linear in the length of the text.
    """

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def starts(rows: Column) -> Column:
            def repeated(row: Column, i: Column) -> Column:
                before, after = F.get(rows, i - 1)["hash"], F.get(rows, i + 1)["hash"]
                return row["hash"].eqNullSafe(before) | row["hash"].eqNullSafe(after)

            return F.sort_array(F.transform(F.filter(rows, repeated), lambda row: row["at"]))

        def grow(total: Column, start: Column) -> Column:
            return F.struct(
                (total["words"] + F.least(F.lit(WINDOW_WORDS), start + WINDOW_WORDS - total["end"])).alias("words"),
                (start + WINDOW_WORDS).alias("end"),
            )

        zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(let(ordered, starts), zero, grow, lambda total: total["words"])

    def windows(held: Column) -> Column:
        # Hashes of one word, then of two, four and eight: each step pairs
        # the hashes with a copy of themselves shifted by the span so far.
        hashes, span = F.transform(held, lambda word: F.xxhash64(word)), 1
        while span < WINDOW_WORDS:
            hashes, span = let(hashes, partial(doubled, span)), 2 * span
        return hashes

    def doubled(span: int, hashes: Column) -> Column:
        size = F.size(hashes) - span
        return F.zip_with(
            F.slice(hashes, 1, size), F.slice(hashes, span + 1, size), lambda left, right: F.xxhash64(left, right)
        )

    def count(held: Column) -> Column:
        return F.when(F.size(held) <= WINDOW_WORDS, F.lit(0)).otherwise(
            let(
                windows(held),
                lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
                    covered(hashes)
                ),
            )
        )

    return let(words, count).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named condition on a text that rejects the document when true."""

    name: str
    rejects: Callable[[Column], Column]


RULES = (
    Rule("too_short", lambda text: F.size(words_of(text)) < 20),
    Rule(
        "repeated_passages",
        lambda text: let(words_of(text), lambda words: 100 * repeated_word_count(words) > 30 * F.size(words)),
    ),
    Rule(
        "symbol_heavy",
        lambda text: 10 * symbol_count(text) > F.length(F.regexp_replace(F.coalesce(text, F.lit("")), WORD_BREAK, "")),
    ),
    Rule("shouting", lambda text: 2 * shout_count(text) > F.size(words_of(text))),
    Rule(
        "repeated_lines",
        lambda text: let(
            written_lines(text), lambda lines: 10 * (F.size(lines) - F.size(F.array_distinct(lines))) > 3 * F.size(lines)
        ),
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """What a rule did on the sample: seconds it took and the share of rows it rejects."""

    rule: Rule
    seconds: float
    rejected: float


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Cost and selectivity of every rule on up to ``sample_rows`` rows of ``docs``."""
    sample = docs.select(F.col(text_col).alias("text")).limit(sample_rows).persist()
    try:
        rows = sample.count()
        found = []
        for rule in rules:
            began = time.perf_counter()
            rejected = sample.where(rule.rejects(F.col("text"))).count()
            found.append(RuleEstimate(rule, time.perf_counter() - began, rejected / max(rows, 1)))
        return found
    finally:
        sample.unpersist()


def order_rules(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Rules by falling rejection per second; the name settles ties."""
    return [e.rule for e in sorted(estimates, key=lambda e: (-e.rejected / max(e.seconds, 1e-6), e.rule.name))]


def first_rejection(text: Column, rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the text, in the given order; null when all pass."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(text), F.lit(rule.name)).otherwise(verdict)
    return verdict


def keep_good_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    ordered = order_rules(estimate_rules(docs, rules, text_col, sample_rows))
    return docs.where(first_rejection(F.col(text_col), ordered).isNull())


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, whether the two basic rules reject it, and the verdict of the cascade.

    The basic rules are the length and repetition rules; they are read from
    the reported counts, so the cascade only evaluates the other rules, and
    only for documents that pass the basic ones.
    """
    others = [rule for rule in RULES if rule.name not in ("too_short", "repeated_passages")]
    ordered = order_rules(estimate_rules(docs, others, text_col))
    text = F.col("text")
    counted = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .withColumn("words", words_of(text))
        .select(
            "doc_id",
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            symbol_count(text).alias("n_symbols"),
            duplicate_line_count(text).alias("n_dup_lines"),
            repeated_word_count(F.col("words")).alias("n_repeat_words"),
        )
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.when(F.col("base_failed"), F.lit(False)).otherwise(first_rejection(text, ordered).isNull()).alias("kept"),
    )
