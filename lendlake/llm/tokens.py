"""Token ids of BPE tokenizer files, with the ids of recurring words remembered.

The vocabulary files come from public tokenizers and are passed as paths. A
file is read on the driver and its text is sent to the tasks, so the executors
need no access to it. Merging is left to ``tiktoken``, which takes a fraction
of the time of ``tokenizers`` and gives the same ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from string import punctuation

import numpy as np
import tiktoken

MAX_WORDS = 1_000_000

# How byte-level BPE parts a text before it merges: English endings, then runs
# of letters, digits or other marks with the space before them, then white space.
BYTE_LEVEL_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

# Letters below this one are normalised and put in lower case alike everywhere.
FIRST_RARE_LETTER = "ɐ"


def tokenizer_text(path: str | None, name: str) -> str:
    """Content of a tokenizer file: ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The byte behind every letter of a byte-level vocabulary: printable ones show themselves, the rest follow U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(0x100 + at): byte for at, byte in enumerate(hidden)}


def merging(tokenizer_json: str, words: str, word_end: bytes = b"") -> tiktoken.Encoding:
    """The merges of a byte-level BPE file, applied to the matches of the pattern ``words``.

    Tokens that end a word close with ``word_end``. Ids have to follow the
    order of the merges, as they do in files of this kind.
    """
    content = json.loads(tokenizer_json)
    vocabulary, letters = content["model"]["vocab"], byte_letters()
    merged = [vocabulary["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")] for pair in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this tokenizer do not follow its merges")
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    suffix = content["model"]["end_of_word_suffix"] or ""
    ranks = {}
    for token, at in vocabulary.items():
        if token not in special:
            ends = bool(suffix) and token.endswith(suffix)
            ranks[bytes(map(letters.__getitem__, token.removesuffix(suffix))) + word_end * ends] = at
    return tiktoken.Encoding("words", pat_str=words, mergeable_ranks=ranks, special_tokens=special)


def only_letters(word: str) -> bool:
    """Whether a word consists of common letters, also once it is in lower case."""
    return word.isalpha() and max(word) < FIRST_RARE_LETTER and (word.isascii() or word.lower().isalpha())


class WordIds(dict):
    """Ids of words that stand after a space, as little-endian unsigned 32-bit integers.

    ``encode`` gives the ids of a text. :meth:`learn` encodes the words that
    are new together, parted by a vertical bar, which is one token and never
    merges with its neighbours. Marks after plain letters are tokens of their
    own as well. The memory is emptied when it is full.
    """

    BAR = " |"

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.bar = encode(self.BAR)
        self.marks: dict[str, bytes] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Makes sure that all these words are remembered."""
        if len(self) >= MAX_WORDS:
            self.clear()
            self.marks.clear()
        new = [word for word in set(words) if word not in self]
        marked, single = [], set()
        for word in new:
            letters = word.rstrip(punctuation)
            if letters != word and only_letters(letters):
                marked.append((word, letters))
                if letters not in self:
                    single.add(letters)
            else:
                single.add(word)
        self.learn_single(single)
        for word, letters in marked:
            marks = word[len(letters) :]
            if marks not in self.marks:
                self.marks[marks] = self.encode(marks)
            self[word] = self[letters] + self.marks[marks]

    def learn_single(self, words: Iterable[str]) -> None:
        """Encodes words that are not yet remembered."""
        plain = [word for word in words if "|" not in word]
        if plain:
            ids = np.frombuffer(self.encode(" " + " | ".join(plain)), "<u4")
            bars = np.flatnonzero(ids == np.frombuffer(self.bar, "<u4")[0]).tolist()
            if len(self.bar) == 4 and len(bars) == len(plain) - 1:
                held = ids.tobytes()
                for word, start, end in zip(plain, [-1, *bars], [*bars, len(ids)], strict=True):
                    self[word] = held[4 * start + 4 : 4 * end]
        for word in words:
            if word not in self:
                self[word] = self.encode(" " + word)


class LowerCaseWordIds(WordIds):
    """Ids of words by a tokenizer file with word ends that drops white space and puts texts in lower case.

    The tokenizer itself encodes all but words of plain letters.
    """

    END = "\0"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = merging(tokenizer_json, "[^\0]+\0", self.END.encode())
        ends = [at for token, at in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[ends] = True
        super().__init__(lambda text: np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes())

    def learn_single(self, words: Iterable[str]) -> None:
        """Encodes words that are not yet remembered."""
        plain = [word for word in words if only_letters(word)]
        if plain:
            ids = np.array(self.merges.encode_ordinary(self.END.join(plain).lower() + self.END), "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            held = ids.tobytes()
            for word, start, end in zip(plain, [0, *ends], ends, strict=False):
                self[word] = held[4 * start : 4 * end]
        super().learn_single([word for word in words if word not in self])


class ByteBpe:
    """Encodes texts with a byte-level BPE tokenizer.

    The split pattern of these tokenizers starts a new word at a space that
    does not stand inside a longer run of white space, so a text can be cut
    there into units, whose ids are remembered in ``words``.
    """

    INSIDE_RUN = re.compile(r"\s (?:\s|$)")
    BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, tokenizer_json: str):
        self.merges = merging(tokenizer_json, BYTE_LEVEL_WORDS)
        self.words = WordIds(self.encode)

    def units(self, text: str) -> list[str]:
        """The text cut at spaces where encoding can start anew; joined by single spaces, the units are the text."""
        return self.BETWEEN_WORDS.split(text) if self.INSIDE_RUN.search(text) else text.split(" ")

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as ``Tokenizer.encode`` gives them without adding special tokens."""
        return np.array(self.merges.encode(text, allowed_special="all"), "<u4").tobytes()


@lru_cache(maxsize=1)
def byte_bpe(tokenizer_json: str) -> ByteBpe:
    """The encoder of this worker process, which keeps its words from task to task."""
    return ByteBpe(tokenizer_json)
