"""Text quality by logistic regression on hashed word n-grams.

Features are words, and n-grams of word shapes: letters become a or A, digits 9,
other characters stay, and repeats count once, so "STOP!!!" is "A!". A word
equal to the one before it has a feature of its own. Each feature counts with
its share of the text's words. Weights are learned one text at a time by
follow-the-regularised-leader updates, which keep unneeded ones at zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.words import bytes_of, mix, slices, spans_hash, text_array, words_of

#: Labelled texts that a model is trained on, about.
SAMPLE_TEXTS = 12_000
FEATURE_BITS = 18
_SHAPE_BASE = 0xA0761D6478BD642F
_SHAPE = np.arange(256, dtype=np.uint64) + np.uint64(1)
_SHAPE[ord("a") : ord("z") + 1] = _SHAPE[128:] = ord("a") + 1
_SHAPE[ord("A") : ord("Z") + 1] = ord("A") + 1
_SHAPE[ord("0") : ord("9") + 1] = ord("9") + 1


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of every word, one row each, and each text's bounds in the rows."""
    words = words_of(texts)
    shape = _SHAPE[bytes_of(texts)]
    fresh = np.ones(len(shape), bool)
    fresh[1:] = shape[1:] != shape[:-1]
    fresh[words.start] = True
    place = np.concatenate([[0], np.cumsum(fresh)])
    shapes = spans_hash(mix(shape[fresh]), _SHAPE_BASE, place[words.start], place[words.stop])
    n = len(words.hashes)
    before = np.zeros(n, np.uint64)
    before[1:] = np.where(words.text[1:] == words.text[:-1], shapes[:-1], 0)
    again = np.zeros(n, np.uint64)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    kinds = [words.hashes, shapes, shapes * np.uint64(3) + before, again]
    rows = np.column_stack([mix(k + np.uint64(i << 40)) >> np.uint64(64 - FEATURE_BITS) for i, k in enumerate(kinds, 1)])
    return rows.astype(np.int32), words.bounds


@dataclass
class QualityModel:
    """Weights of the hashed features and the bias."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], passes: int = 3, rate: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> QualityModel:
        """Learn from each text's features and their shares; without any text the score is 1/2."""
        size = (1 << FEATURE_BITS) + 1
        z, n = np.zeros(size), np.zeros(size)
        prepared = [(np.append(at, size - 1), np.append(share, 1).astype(np.float32)) for at, share in rows]
        for turn in range(passes):
            for i in np.random.default_rng(turn).permutation(len(prepared)):
                at, value = prepared[i]
                zs, ns = z[at], n[at]
                w = np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) / ((1.0 + np.sqrt(ns)) / rate + l2))
                gradient = (_sigmoid(w @ value) - labels[i]) * value
                grown = ns + gradient**2
                z[at] = zs + gradient - (np.sqrt(grown) - np.sqrt(ns)) / rate * w
                n[at] = grown
        weights = np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1.0 + np.sqrt(n)) / rate + l2))
        return cls(weights[:-1].astype(np.float32), float(weights[-1]))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label 1 for each text."""
        found = []
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            rows, bounds = features(text_array(part, "text"))
            total = np.concatenate([[0.0], np.cumsum(self.weights[rows].sum(1, np.float64))])
            found.append((total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(1, np.diff(bounds)))
        return _sigmoid(np.concatenate(found) + self.bias) if found else np.zeros(0)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


_VECTOR = T.StructType([T.StructField("at", T.ArrayType(T.IntegerType())), T.StructField("share", T.ArrayType(T.FloatType()))])


@F.arrow_udf(_VECTOR)
def _vectors(texts: pa.Array) -> pa.Array:
    """The distinct features of each text and their shares of its words' features."""
    at, share = [], []
    for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
        rows, bounds = features(text_array(part, "text"))
        for a, b in zip(bounds[:-1], bounds[1:]):
            found, count = np.unique(rows[a:b], return_counts=True)
            at.append(found)
            share.append((count / max(1, b - a)).astype(np.float32))
    return pa.StructArray.from_arrays([pa.array(at, pa.list_(pa.int32())), pa.array(share, pa.list_(pa.float32()))], ["at", "share"])


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id") -> QualityModel:
    """Train on a sample of about SAMPLE_TEXTS rows, drawn by hash; rows without a label are ignored."""
    rows = labelled.filter(F.col(label).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.xxhash64(key, text).alias("draw")
    )
    chance = min(1.0, SAMPLE_TEXTS / max(1, rows.count()))
    drawn = rows.filter(F.pmod("draw", F.lit(1 << 30)) < chance * (1 << 30))
    sample = drawn.select("draw", "label", _vectors("text").alias("v")).select("draw", "label", "v.at", "v.share").toArrow().sort_by("draw")
    rows = [(a.values.to_numpy().astype(np.int32), b.values.to_numpy()) for a, b in zip(sample["at"], sample["share"])]
    return QualityModel.fit(rows, sample["label"].to_pylist())


def quality_score(text: Column | str, model: Broadcast) -> Column:
    """Probability of good quality (0 to 1) of each text; the same value for all texts without words, null included."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.score(texts))

    return score(text)
