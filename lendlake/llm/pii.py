"""Detection and redaction of personal data: e-mail addresses, IP addresses, card and phone numbers.

Exact patterns give spans that always count. Beside them, high-recall
generators propose overlapping candidates: anything that looks like an address,
a dotted number or a group of digits. Boosted trees score each candidate by its
format, the characters around it and the words before it, without the mark that
the exact pattern insists on (the plus sign of a phone number), so that the same
kind of data written slightly otherwise is found too. The trees learn from the
sure spans of all documents, and from their phone numbers also as written within
their country; what only lacks the mark is no counterexample. A threshold per
kind is set on the half of the documents that the trees have not seen, high
enough that 95 % of what passes is personal data. Formats are described in few
steps, so the tasks count how often each occurs and only these counts are
brought together: their number depends on how many ways of writing there are,
not on the size of the table.

A card number may stand in a longer run of digits, before an expiry date, a code
or another card. There each stretch of whole digit groups with the length and
check digit of a card is a candidate, and one written like a card, in one group
or in fours, always counts.

Odd input: a null text counts as empty; an empty table, or one without
personal data, leaves the sure spans alone; repeated rows and extra columns are
fine. The time for a text grows in proportion to its length, also where it is one
long run of letters or digits. Positions count code points, ends excluded.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.boosted_trees import Tree, fit_trees, score
from lendlake.llm.text import byte_texts, pack_rows, schema_of, unpack_rows

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: All that may be an IP address, a card or a phone number lies within such stretches, but for a sign before them; most texts have none.
NUMBERS = re.compile(r"[0-9][ ().0-9+-]{3,}[0-9]")
# A number starts where no digit stands before it: a search from each of its digits would take quadratic time.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT_RUN = re.compile(r"[0-9](?:[ .-]?[0-9]){15,}")
#: A phone number without its plus sign: an area code, then groups that end in four digits or twice two.
UNMARKED_PHONE = re.compile(r"(?:[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,3})[ .-]?[0-9]{3,4}[ .-](?:[0-9]{4}|[0-9]{2}[ .-][0-9]{2})")
COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[ .-]?(?=\()|\+[0-9]{1,3}[ .-]")
PHONE_WORD = re.compile(r"\b(?:call|phone|t[eé]l|mobile?|cell|fax|anruf|appel|llam)", re.IGNORECASE)
#: So many characters before a candidate are searched for words that announce it.
NEARBY = 24
MOST_CARD_DIGITS = 19
#: A card number has at most so many groups of digits.
CARD_GROUPS = 5
#: Where the numbers in a candidate stop being days, parts of an IP address, or years.
NUMBER_STEPS = (31, 255, 1899, 2099)
ADDRESS = re.compile(r"(?<![^\s@<>()\[\]\",;:])[^\s@<>()\[\]\",;:]+@[^\s@<>()\[\]\",;:]+")
# Kind and pattern; where numbers follow each other, the long and the short reading of a phone number both become
# candidates, and those of a card number come from card_stretches.
NUMBER_CANDIDATES = (
    (1, re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){2,}")),
    (2, re.compile(r"[0-9](?:[ .-]?[0-9]){11,}")),
    (3, re.compile(r"[+(]?[0-9][ ().0-9-]{5,}[0-9]")),
    (3, re.compile(r"(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")),
)


class Span(NamedTuple):
    """A stretch of text that holds personal data; ``kind`` is a place in :data:`KINDS`."""

    kind: int
    start: int
    end: int


class Taken:
    """The characters of a text that spans already hold."""

    def __init__(self, text: str, spans: Iterable[Span]):
        self.held = bytearray(len(text))
        for span in spans:
            self._hold(span)

    def _hold(self, span: Span) -> None:
        self.held[span.start : span.end] = b"\1" * (span.end - span.start)

    def meets(self, span: Span) -> bool:
        """Whether a span overlaps one of those before."""
        return self.held.find(1, span.start, span.end) >= 0

    def add(self, span: Span) -> bool:
        """Takes a span, unless it overlaps one of those before; whether it did."""
        free = not self.meets(span)
        if free:
            self._hold(span)
        return free


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def number_matches(text: str, *patterns: re.Pattern) -> Iterator[list[re.Match]]:
    """What each pattern of numbers finds in a text."""
    stretches = [(max(0, found.start() - 1), found.end()) for found in NUMBERS.finditer(text)]
    for pattern in patterns:
        yield [found for start, end in stretches for found in pattern.finditer(text, start, end)]


def exact_spans(text: str) -> list[Span]:
    """What the exact patterns find: per kind the leftmost matches that do not overlap and pass their check."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL_PART.fullmatch(text[start - 1]):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            spans.append(Span(0, start, found.end()))
            last = found.end()
        at = text.find("@", max(at + 1, last))
    ips, cards, phones = number_matches(text, IP, CARD, PHONE)
    for found in ips:
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in (part.lstrip("0") for part in found[0].split("."))):
            spans.append(Span(1, found.start(), found.end()))
    for kind, matches, least, most in ((2, cards, 16, 19), (3, phones, 8, 15)):
        for found in matches:
            digits = re.sub("[^0-9]", "", found[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                spans.append(Span(kind, found.start(), found.end()))
    return spans


def card_stretches(text: str) -> Iterator[tuple[Span, list[int]]]:
    """Stretches of whole digit groups that have the length and check digit of a card number, with their group lengths."""
    for run in next(number_matches(text, DIGIT_RUN)):
        groups = [(found.start(), found.end()) for found in re.compile("[0-9]+").finditer(text, run.start(), run.end())]
        for first, (start, _) in enumerate(groups):
            digits, lengths = "", []
            for at, end in groups[first : first + MOST_CARD_DIGITS + 1]:
                digits += text[at:end]
                lengths.append(end - at)
                if len(digits) > MOST_CARD_DIGITS:
                    break
                if len(digits) >= 16 and passes_luhn(digits):
                    yield Span(2, start, end), lengths[:]


def sure_spans(text: str, exact: list[Span] | None = None) -> list[Span]:
    """The exact spans, and beside them the card numbers written in one group or in fours within longer runs of digits."""
    found = exact_spans(text) if exact is None else [*exact]
    taken = Taken(text, found)
    for span, lengths in card_stretches(text):
        if (len(lengths) == 1 or (set(lengths[:-1]) == {4} and lengths[-1] <= 4)) and taken.add(span):
            found.append(span)
    return found


def format_of(text: str, span: Span) -> bytes:
    """Format of a candidate and of its surroundings, one small number per feature; digits within an e-mail address do not matter."""
    found, before, after = text[span.start : span.end].lstrip("+"), text[max(0, span.start - 1) : span.start], text[span.end : span.end + 1]
    groups = re.findall("[0-9]+", found) if span.kind else []
    digits = "".join(groups)
    lengths = [len(group) for group in groups] or [0]
    return bytes(
        (
            min(len(found), 24),
            min(len(digits), MOST_CARD_DIGITS + 1),
            min(len(groups), CARD_GROUPS + 1),
            min(lengths[0], 9),
            min(lengths[-1], 9),
            min(max(lengths), 9),
            bisect_left(NUMBER_STEPS, max((int(group) for group in groups if len(group) < 6), default=10**6)),
            min(found.count("."), 4),
            min(found.count("-") + found.count(" "), CARD_GROUPS),
            min(found.count("("), 2),
            min(found.rpartition("@")[2].count("."), 4),
            min(len(found.rpartition(".")[2]), 9),
            12 <= len(digits) <= MOST_CARD_DIGITS and passes_luhn(digits),
            before.isalnum() or before in ("=", "_", "/", "#"),
            after.isalnum() or after in ("=", "_", "/", "%"),
            PHONE_WORD.search(text[max(0, span.start - NEARBY) : span.start]) is not None,
        )
    )


def candidates(text: str) -> list[Span]:
    """Everything that may be personal data; spans may overlap."""
    found = {span for span, _ in card_stretches(text)}
    if "@" in text:
        found |= {Span(0, *address.span()) for address in ADDRESS.finditer(text)}
    for (kind, _), matches in zip(NUMBER_CANDIDATES, number_matches(text, *(pattern for _, pattern in NUMBER_CANDIDATES)), strict=True):
        found |= {Span(kind, *number.span()) for number in matches}
    return sorted(found)


def label(text: str, span: Span, sure: set[Span], taken: Taken) -> float | None:
    """What a candidate teaches: 1 for personal data, 0 for other text, nothing where the patterns cannot tell; ``taken`` holds the sure spans."""
    if span in sure:
        return 1.0
    found = text[span.start : span.end]
    digits = re.sub("[^0-9]", "", found)
    if span.kind == 2 and 16 <= len(digits) <= 19 and passes_luhn(digits) and len(re.findall("[0-9]+", found)) <= CARD_GROUPS:
        return None
    if span.kind == 3 and UNMARKED_PHONE.fullmatch(found) and not taken.meets(span):
        return None
    return 0.0


def other_spellings(text: str, sure: set[Span]) -> Iterator[bytes]:
    """Formats of the sure phone numbers as if written without country code, as they are and with one kind of separator."""
    for span in sorted(sure):
        code = COUNTRY_CODE.match(text, span.start, span.end) if span.kind == 3 else None
        if code:
            before, national, after = text[max(0, span.start - NEARBY) : span.start], text[code.end() : span.end], text[span.end : span.end + 1]
            for found in (national, *(mark.join(re.findall("[0-9]+", national)) for mark in "-.")):
                yield format_of(before + found + after, Span(3, len(before), len(before) + len(found)))


@dataclass
class Detector:
    """Trees and threshold per kind; without trees only the sure spans count."""

    trees: dict[int, list[Tree]]
    thresholds: dict[int, float]
    #: Chances of the formats met so far, by kind and format.
    known: dict[tuple[int, bytes], float] = field(default_factory=dict)

    def chance(self, kind: int, found: bytes) -> float:
        """How likely a candidate of this format is personal data."""
        if (kind, found) not in self.known:
            self.known[kind, found] = float(score(self.trees[kind], np.array([[*found]], float))[0])
        return self.known[kind, found]

    def spans(self, text: str, exact: list[Span] | None = None) -> list[Span]:
        """Sure spans, and the best-scored candidates that overlap no other span, by kind and start; ``exact`` are the exact ones, if known."""
        found = sure_spans(text, exact)
        proposed = [span for span in candidates(text) if span.kind in self.trees] if self.trees else []
        scored = [(-self.chance(span.kind, format_of(text, span)), span) for span in proposed]
        taken = Taken(text, found)
        found += [span for chance, span in sorted(scored) if -chance >= self.thresholds[span.kind] and taken.add(span)]
        return sorted(found)


def count_formats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(part, kind, label, format, rows)``: how often candidates of each format are personal data (1) or not (0), per half of the documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for encoded in byte_texts(batch.column(0)):
                text, part = encoded.decode("utf-8", "replace"), zlib.crc32(encoded) % 2
                proposed = candidates(text)
                sure = set(sure_spans(text)) if proposed else set()
                taken = Taken(text, sure)
                known = [(span, label(text, span, sure, taken)) for span in proposed]
                found.update((part, span.kind, value, format_of(text, span)) for span, value in known if value is not None)
                if part == 0:
                    found.update((part, 3, 1.0, spelling) for spelling in other_spellings(text, sure))
            rows = [(*key, count) for key, count in found.items()]
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.int64())
            arrays = [pa.array([row[at] for row in rows], kind) for at, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["part", "kind", "label", "format", "rows"])

    counts = docs.select(F.col(f"`{text_col}`")).mapInArrow(counted, "part long, kind long, label double, format binary, rows long")
    return counts.groupBy("part", "kind", "label", "format").agg(F.sum("rows").alias("rows"))


def fit_detector(docs: DataFrame, text_col: str = "text") -> Detector:
    """Learns from the candidates of all documents which formats are personal data."""
    table = count_formats(docs, text_col).orderBy("part", "kind", "label", "format").toArrow()
    part, kinds, labels, rows = (table.column(name).to_numpy() for name in ("part", "kind", "label", "rows"))
    x = np.array([[*found] for found in table.column("format").to_pylist()], float)
    trees, thresholds = {}, {}
    for kind in range(len(KINDS)):
        seen, unseen = (kinds == kind) & (part == 0), (kinds == kind) & (part == 1)
        if not labels[seen].any() or not labels[unseen].any():
            continue
        fitted = fit_trees(x[seen], labels[seen], rows[seen])
        chances = score(fitted, x[unseen])
        order = np.argsort(-chances, kind="stable")
        passed = rows[unseen][order]
        right = (passed * labels[unseen][order]).cumsum() / passed.cumsum()
        last_of_score = np.append(np.diff(chances[order]) != 0, True)
        good = np.flatnonzero((right >= PRECISION) & last_of_score)
        if len(good):
            trees[kind], thresholds[kind] = fitted, max(0.5, float(chances[order][good[-1]]))
    return Detector(trees, thresholds)


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, exact, spans)``: exact spans and all spans of every document, each as (kind, start, end)."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_detector(docs, text_col))
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            exact, spans = [], []
            for text in (x.decode("utf-8", "replace") for x in byte_texts(batch.column(1))):
                base = exact_spans(text)
                for column, found in ((exact, sorted(base)), (spans, shared.value.spans(text, base))):
                    column.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(exact, kind), pa.array(spans, kind)], ["doc_id", "exact", "spans"])

    span = "array<struct<kind: string, start: bigint, end: bigint>>"
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, exact {span}, spans {span}")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, last = [], 0
    for start, end, kind in sorted((span.start, span.end, span.kind) for span in spans):
        if start >= last:
            parts += [text[last:start], f"[{KINDS[kind]}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in the text; all rows and columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_detector(docs, text_col))
    packed = pack_rows(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x and x.decode("utf-8", "replace") for x in byte_texts(batch.column(2))]
            clean = pa.array([redacted(text, shared.value.spans(text)) if text else "" for text in texts], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), clean], ["row", "doc_id", "text"])

    return unpack_rows(packed.mapInArrow(run, schema_of(packed, "row", "doc_id", "text")), docs.columns, text_col)


def redaction_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, edits)``: what would replace the exact spans of each text, as (start, end, text)."""
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("text", pa.string())]))
        for batch in batches:
            edits = []
            for text in byte_texts(batch.column(1)):
                found, last = [], 0
                for start, end, at in sorted((s.start, s.end, s.kind) for s in exact_spans(text.decode("utf-8", "replace"))):
                    if start >= last:
                        found.append({"start": start, "end": end, "text": f"[{KINDS[at]}]"})
                        last = end
                edits.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(edits, kind)], ["doc_id", "text", "edits"])

    doc_id = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {doc_id}, text string, edits array<struct<start: bigint, end: bigint, text: string>>")
