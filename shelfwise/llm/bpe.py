"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a word, exactly one token can end its encoding: the one
that is compatible with the token that ends the prefix before it. A suffix
automaton of the vocabulary finds the tokens that end at each position, and a
memo of pair tests picks the compatible one. Following the stored tokens back
from the end gives the same ids as merging pairs by rank, in linear time.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.automaton import SuffixAutomaton
from shelfwise.llm.word_cache import WordCache

_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_CHUNKS = regex.compile(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+")
#: Where a cut before every space would part white space that belongs together.
_JOINED_SPACE = regex.compile(r"\p{White_Space} (?:\p{White_Space}|\Z)")
_PAIR_ENTRIES = 800_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary given as the text of a tokenizers JSON file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        letters = _byte_letters()
        vocabulary = {bytes(letters[c] for c in t): i for t, i in data["model"]["vocab"].items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        for text in self.special:
            vocabulary.pop(text.encode(), None)
        self.bytes_of = {i: t for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
        self.rank = {}
        for rank, (a, b) in enumerate(pairs):
            a, b = (vocabulary[bytes(letters[c] for c in x)] for x in (a, b))
            self.rank[a, b] = rank, vocabulary[self.bytes_of[a] + self.bytes_of[b]]
        self.byte_id = [vocabulary[bytes([b])] for b in range(256)]
        self.halves: dict[int, tuple[int, int, int]] = {}
        self.automaton = SuffixAutomaton(sorted(vocabulary))
        self.ending = self._tokens_by_state(vocabulary)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.cache = WordCache(lambda word: self.chunk_ids(" " + word), self.chunk_ids)
        self.specials = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def _tokens_by_state(self, vocabulary: dict[bytes, int]) -> list[tuple[tuple[int, int], ...]]:
        """For each state, the (length, id) of all tokens that end its substrings, longest first.

        Also notes the last merge that makes each token.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in self.automaton.next]
        for token, i in vocabulary.items():
            state = 0
            for byte in token:
                state = self.automaton.next[state][byte]
            if self._merged(token) == i:
                found[state].append((len(token), i))
        every: list[tuple[tuple[int, int], ...]] = [()] * len(found)
        for state in sorted(range(1, len(found)), key=self.automaton.length.__getitem__):
            own = tuple(sorted(found[state], reverse=True))
            every[state] = own + every[self.automaton.link[state]] if own else every[self.automaton.link[state]]
        return every

    def _merged(self, text: bytes) -> int | None:
        """The one token that joining pairs by rank makes of the text, or None if more are left."""
        ids = [self.byte_id[b] for b in text]
        last = None
        while len(ids) > 1:
            found = [(*self.rank[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.rank]
            if not found:
                return None
            rank, joined, i = min(found)  # of equal pairs the leftmost
            last = rank, ids[i], ids[i + 1]
            ids[i : i + 2] = [joined]
        if last:
            self.halves[ids[0]] = last
        return ids[0]

    def _fits(self, a: int, b: int) -> bool:
        """Whether the two tokens stay as they are when their texts are encoded together.

        Undoes the merges next to the border, latest first. The tokens would not have
        come about if what then meets there had a merge that comes before the undone one.
        """
        rank, halves, single = self.rank, self.halves, (-1, 0, 0)
        left, right = a, b
        fits = (left, right) not in rank
        while fits:
            made_left, made_right = halves.get(left, single), halves.get(right, single)
            if made_left is made_right is single:
                break
            if made_left[0] > made_right[0]:
                left = made_left[2]
                fits = rank.get((left, right), made_left)[0] >= made_left[0]
            else:
                right = made_right[1]
                # Of equal pairs the leftmost is merged first, here the one over the border.
                fits = (left, right) not in rank or rank[left, right][0] > made_right[0]
        self.compatible[a, b] = fits
        return fits

    def word_ids(self, word: bytes) -> list[int]:
        """Ids of one word of the split pattern."""
        step, link, length, ending = self.automaton.next, self.automaton.link, self.automaton.length, self.ending
        known = self.compatible.get
        sizes, tokens = [0], [-1]
        state = matched = end = 0
        for byte in word:
            end += 1
            following = step[state].get(byte)
            while following is None:
                state = link[state]
                matched = length[state]
                following = step[state].get(byte)
            state = following
            matched += 1
            for size, token in ending[state]:
                if size <= matched:
                    if size == end:
                        break
                    before = tokens[end - size]
                    fits = known((before, token))
                    if fits or fits is None and self._fits(before, token):
                        break
            sizes.append(size)
            tokens.append(token)
        ids = []
        while end:
            ids.append(tokens[end])
            end -= sizes[end]
        return ids[::-1]

    def chunk_ids(self, text: str) -> bytes:
        """Ids of text that other text follows only after white space or not at all."""
        if text[1:].isalpha() and text[0] == " ":
            return array("I", self.word_ids(text.encode())).tobytes()
        return array("I", [i for word in _WORDS.findall(text) for i in self.word_ids(word.encode())]).tobytes()

    def _plain_ids(self, text: str) -> bytes:
        if _JOINED_SPACE.search(text):
            return b"".join(
                [self.cache[c[1:]] if c[0] == " " else self.chunk_ids(c) for c in _CHUNKS.findall(text)]
            )
        first, *rest = text.split(" ")
        return self.chunk_ids(first) + b"".join(map(self.cache.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian 32-bit numbers; names of special tokens become those tokens."""
        self.cache.trim()
        if len(self.compatible) > _PAIR_ENTRIES:
            self.compatible.clear()
        if self.specials is None or not self.specials.search(text):
            return self._plain_ids(text)
        ids, start = [], 0
        for found in self.specials.finditer(text):
            ids += [self._plain_ids(text[start : found.start()]), array("I", [self.special[found[0]]]).tobytes()]
            start = found.end()
        return b"".join([*ids, self._plain_ids(text[start:])])

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def encode_column(text: Column | str, definition: str) -> Column:
    """Ids of each text as binary, four little-endian bytes each; a null text counts as empty."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(definition)
        return pa.array([codec.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode(text)


def decode_column(ids: Column | str, definition: str) -> Column:
    """The text of each row's ids."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(definition)
        return pa.array([codec.decode(r.as_py() or b"") for r in rows], pa.string())

    return decode(ids)


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (as of encode_column) and ``decoded``, their text again.

    ``definition`` is the text of a byte-level BPE tokenizer's JSON file.
    Existing columns of these two names are replaced.
    """
    return docs.withColumn("ids", encode_column(text, definition)).withColumn("decoded", decode_column("ids", definition))
