"""Token ids of whole Arrow columns, in which each different word is tokenized once.

Texts are cut at spaces and newlines, which no token of the supported tokenizers
reaches over from the word before. Arrow cuts them, finds the different words
and puts their ids in place; Python only sees each different word.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Different words that are remembered from batch to batch, at most.
WORDS = 400_000
#: Letters up to which a word is remembered; longer ones seldom return.
LONGEST = 10
#: Marks of the start of a text, its end, and punctuation that follows a letter.
FIRST, LAST, INNER = "\x1d", "\x1e", "\x1f"
_SPACE = r"[\s\v\x{85}\p{Z}]"


class TokenIds:
    """Ids of texts under a tokenizers JSON ``definition``, each text followed by ``end``.

    ``letter`` matches letters after which a punctuation mark is always a token of
    its own, ``joined`` texts that can't be cut into words and are tokenized whole.
    """

    letter: str
    joined = ""
    #: What a newline becomes before texts are cut at spaces.
    newline = " \n"

    def __init__(self, definition: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.end = np.array([end], "<u4").tobytes()
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "(?i)" + "|".join([r"[\x1c-\x1f]", *special, *filter(None, [self.joined])])
        self.punctuated = rf"({self.letter})([.,;:!?])([ \n])"
        self.words: dict[str, bytes] = {}

    def _text(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _plain(self, texts: pa.Array) -> pa.Array:
        """Texts with fewer different words and the same ids."""
        return texts

    def _letters(self, word: str, before: str = "") -> bytes:
        """Ids of what is one word for the model, after a letter that stands for a space."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(before + word)]).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word after a space, or of one that begins with its newline."""
        raise NotImplementedError

    def _marked(self, word: str) -> bytes:
        if word[:1] in (FIRST, INNER):
            return self._text(word[1:])
        return self.end if word == LAST else self._word(word)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as little-endian 32-bit numbers; a null text counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        is_whole = pc.match_substring_regex(texts, self.whole)
        first, last, nothing = (pa.scalar(t, pa.large_string()) for t in (FIRST, " " + LAST, ""))
        marked = pc.binary_join_element_wise(first, self._plain(pc.if_else(is_whole, nothing, texts)), last, nothing)
        marked = pc.replace_substring_regex(marked, self.punctuated, rf"\1 {INNER}\2\3")
        words = pc.split_pattern(pc.replace_substring(marked, "\n", self.newline), " ")
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_pylist()
        known = self.words
        new = {word: self._marked(word) for word in different if word not in known}
        ids = pa.array([known[w] if w in known else new[w] for w in different], pa.large_binary()).take(coded.indices)
        if len(known) > WORDS:
            known.clear()
        known.update({word: found for word, found in new.items() if len(word) <= LONGEST})
        # All words lie one after another; a text's ids end where its last word's do.
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.asarray(words.offsets)]
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), ids.buffers()[2]])
        whole = [self._text(t) + self.end for t in texts.filter(is_whole).to_pylist()]
        return pc.replace_with_mask(ids, is_whole, pa.array(whole, pa.large_binary())) if whole else ids


class ByteLevelIds(TokenIds):
    """For byte-level BPE without normalisation, where a word has the space before it.

    Three white spaces in a row, or two at the end of a text, belong together.
    """

    letter = r"\pL"
    joined = _SPACE + "{3}|" + _SPACE + r"{2}\z"

    def _word(self, word: str) -> bytes:
        if word.isalpha():
            return self._letters(word, chr(self.letters[32]))
        return self._text(word if word[:1] == "\n" else " " + word)


class LowerCaseIds(TokenIds):
    """For BPE with word ends that lower-cases texts and drops white space.

    Other letters than these can lower-case or compose to something with a mark that
    belongs to the punctuation after it.
    """

    letter = "[A-Za-zÀ-ÖØ-öø-ÿ]"
    newline = " "

    def _plain(self, texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    def _word(self, word: str) -> bytes:
        if word.isalpha() and max(word) <= "ÿ":
            return self._letters(word.lower())
        return self._text(word)
