"""A bounded memo of results for single words."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

#: ASCII punctuation other than the apostrophe, which can belong to a word.
MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


class WordCache(dict):
    """Maps a word to bytes, computed when first needed.

    ``marks`` gives what punctuation marks at the end add to a word of letters,
    so that such words need no entries of their own. When full, the entries
    become the older half, from which those still in use return.
    """

    def __init__(self, compute: Callable[[str], bytes], marks: Callable[[str], bytes], entries: int = 400_000, longest: int = 60):
        self.compute, self.marks, self.entries, self.longest = compute, lru_cache(10_000)(marks), entries, longest
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if len(letters) < len(word) <= self.longest and letters.isalpha():
            return self[letters] + self.marks(word[len(letters) :])
        found = self.older.get(word)
        if found is None:
            found = self.compute(word)
        if len(word) <= self.longest:
            self[word] = found
        return found

    def trim(self) -> None:
        """Make room; call between texts."""
        if len(self) > self.entries:
            self.older = dict(self)
            self.clear()
