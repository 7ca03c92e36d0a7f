"""Language identification by cross-parsing.

Each language has a suffix automaton of some labelled text. A text is parsed
into phrases, each the longest match in a language's text; matches end at word
ends. The phrases, normalised by the size of the language's text, estimate the
cross entropy in bits per letter. The language with the least wins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.automaton import SuffixAutomaton
from shelfwise.llm.word_cache import WordCache

#: Labelled texts that a model takes from each language, and letters of them.
SAMPLE_TEXTS = 200
SAMPLE_LETTERS = 150_000
#: Letters that one text adds to the sample at most.
PIECE_LETTERS = SAMPLE_LETTERS // 8
#: Phrases that a letter takes which a language's sample lacks: an escape and the letter.
UNSEEN_LETTER = 2
UNKNOWN = "und"


def _letters(word: str) -> str:
    return word if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).strip()


@dataclass
class LanguageModel:
    """Automata of the languages, and the weight of a phrase in each."""

    languages: list[str]
    steps: list[list[dict[str, int]]]
    bits: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, list[str]]) -> LanguageModel:
        """Learn from labelled texts; a language whose texts have no letters is left out."""
        languages, steps, bits = [], [], []
        for language, texts in sorted(samples.items()):
            words = [w for t in texts for w in _letters(t.lower()).split()]
            if words:
                text = " ".join(words) + " "
                languages.append(language)
                steps.append(SuffixAutomaton([text]).next)
                bits.append(math.log2(len(text) + 1))
        return cls(languages, steps, np.array(bits))

    def parse(self, word: str) -> bytes:
        """The word's letters and the phrases it takes in each language, as 32-bit numbers."""
        letters = _letters(word)
        counts = [len(letters) - letters.count(" ")]
        for step in self.steps:
            phrases = 0
            for part in letters.split():
                state = 0
                for c in part + " ":
                    following = step[state].get(c)
                    if following is None:
                        phrases += state > 0
                        following = step[0].get(c)
                        if following is None:
                            phrases += UNSEEN_LETTER
                            following = 0
                    state = following
                phrases += state > 0
            counts.append(phrases)
        return np.array(counts, np.int32).tobytes()

    @cached_property
    def parsed(self) -> WordCache:
        """A memo of parse."""
        return WordCache(self.parse, lambda marks: b"")

    def __getstate__(self) -> dict:
        """Tasks start with a memo of their own."""
        return {k: v for k, v in vars(self).items() if k != "parsed"}

    def predict(self, text: str) -> tuple[str, float]:
        """The language, and its share when languages are weighted by their inverse entropy."""
        self.parsed.trim()
        words = text.lower().split()
        counts = np.frombuffer(b"".join(map(self.parsed.__getitem__, words)), np.int32).reshape(-1, len(self.bits) + 1)
        letters, *found = counts.sum(0, np.int64)
        if not letters or not self.languages:
            return UNKNOWN, 0.0
        entropy = np.array(found) * self.bits / letters
        weight = entropy.min() / np.maximum(entropy, 1e-12) if entropy.min() > 0 else (entropy == entropy.min()).astype(float)
        best = int(np.argmin(entropy))
        return self.languages[best], float(weight[best] / weight.sum())


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> LanguageModel:
    """A model of at most SAMPLE_TEXTS texts and about SAMPLE_LETTERS letters per language.

    Of a long text, PIECE_LETTERS letters are learned from, so that languages with only long texts are known too.
    The sample depends on the ids and texts only. Rows without a language or text are ignored.
    """
    rows = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text"), F.xxhash64(key, text).alias("draw"))
    rows = rows.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    chance = F.lit(0.0)
    for name, count in counts.items():
        chance = F.when(F.col("lang") == name, SAMPLE_TEXTS / count).otherwise(chance)
    samples: dict[str, list[str]] = {}
    size: dict[str, int] = {}
    drawn = rows.filter(F.pmod("draw", F.lit(1 << 30)) < chance * (1 << 30))
    drawn = drawn.withColumn("text", F.substring("text", 1, PIECE_LETTERS))
    for row in drawn.orderBy("draw").toLocalIterator():
        if size.get(row["lang"], 0) + len(row["text"]) <= SAMPLE_LETTERS:
            samples.setdefault(row["lang"], []).append(row["text"])
            size[row["lang"]] = size.get(row["lang"], 0) + len(row["text"])
    return LanguageModel.fit(samples)


def predict_language(text: Column | str, model: Broadcast) -> Column:
    """``lang`` and ``score`` (0 to 1) of each text; ``und`` and 0 for a null text or one without letters."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.value.predict(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"]
        )

    return predict(text)
