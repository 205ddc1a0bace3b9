"""Token counts that follow edits without encoding whole texts again.

A :class:`TokenTree` keeps the pre-tokens of a text in the leaves of a segment
tree whose nodes sum characters and tokens. An edit finds its leaves from the
top, encodes only them, with the neighbours whose tokens the edit can change,
and updates the sums above. The counts equal those of encoding the edited text.

Odd input: null texts count as empty; documents without edits are counted
once; edits are ``(start, end, text)`` in code points of the original text and
do not overlap; an empty table gives an empty result; extra columns are fine.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.text import byte_texts
from lendlake.llm.tokens import ByteBpe, byte_bpe, tokenizer_text


class TokenTree:
    """The token count of one text under edits."""

    def __init__(self, encoder: ByteBpe, text: str):
        first, *rest = encoder.units(text)
        self.encoder = encoder
        self.leaves = [first, *(" " + unit for unit in rest)]
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        encoder.words.learn(rest)
        counts = [len(encoder.encode(first)) // 4, *(len(encoder.words[unit]) // 4 for unit in rest)]
        spare = [0] * (self.size - len(self.leaves))
        self.tokens = [0] * self.size + counts + spare
        self.characters = [0] * self.size + list(map(len, self.leaves)) + spare
        for node in range(self.size - 1, 0, -1):
            self._sum(node)
        self.encoded = 0

    def _sum(self, node: int) -> None:
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
        self.characters[node] = self.characters[2 * node] + self.characters[2 * node + 1]

    @property
    def total(self) -> int:
        """Tokens of the present text."""
        return self.tokens[1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and the place of its first one; the end of the text is in the last leaf."""
        if not self.characters[1]:
            return 0, 0
        at, node, start = min(at, self.characters[1] - 1), 1, 0
        while node < self.size:
            node *= 2
            if at - start >= self.characters[node]:
                start += self.characters[node]
                node += 1
        return node - self.size, start

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.size
        self.tokens[node], self.characters[node] = tokens, len(text)
        while node > 1:
            node //= 2
            self._sum(node)

    def replace(self, start: int, end: int, text: str) -> None:
        """Puts ``text`` in place of the characters from ``start`` to before ``end`` of the present text."""
        low, begins = self._find(start)
        high = max(low, self._find(max(start, end - 1))[0])
        touched = "".join(self.leaves[low : high + 1])
        touched = touched[: start - begins] + text + touched[end - begins :]
        while low and (len(touched) < 2 or touched[0] != " " or touched[1].isspace()):
            low -= 1
            touched = self.leaves[low] + touched
        while high + 1 < len(self.leaves) and (not touched or touched[-1].isspace() or not self.leaves[high + 1]):
            high += 1
            touched += self.leaves[high]
        for leaf in range(low + 1, high + 1):
            if self.leaves[leaf]:
                self._set(leaf, "", 0)
        count = len(self.encoder.encode(touched)) // 4
        self.encoded += count
        self._set(low, touched, count)


def edited_token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, n_edits, n_tokens_after, n_encoded)`` for documents ``(doc_id, text, edits)``.

    ``n_encoded`` counts the tokens encoded again because of the edits.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer, "byte_bpe_50k.json"))
    source = docs.select("doc_id", "text", "edits")
    names = ["n_tokens", "n_edits", "n_tokens_after", "n_encoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(vocabulary.value)
        for batch in batches:
            rows = []
            for text, edits in zip(byte_texts(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                text = text.decode("utf-8", "replace")
                if not edits:
                    count = len(encoder.encode(text)) // 4
                    rows.append((count, 0, count, 0))
                    continue
                tree = TokenTree(encoder, text)
                before = tree.total
                for edit in sorted(edits, key=lambda edit: -edit["start"]):
                    tree.replace(edit["start"], edit["end"], edit["text"])
                rows.append((before, len(edits), tree.total, tree.encoded))
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *names])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in names))
