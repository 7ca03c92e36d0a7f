"""Removal of passages that a corpus repeats.

A window is a fixed number of consecutive words of one text. Every word inside
a window whose words also start anywhere else, in the same text or another, is
removed; overlapping windows merge into one removed passage. Words are runs of
anything but ASCII white space and are compared as they stand.

Windows are compared by Rabin-Karp hashes counted in Spark. A window can only
repeat if its anchor does, the short word run with the smallest hash inside it.
Neighbouring windows mostly share their anchor, so anchors are counted first
and only windows with a repeated anchor are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved
from shelfwise.llm.words import Words, slices, text_array, words_of

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
_KEY, _STARTS, _RESULT = "__key", "__starts", "__result"


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word and hash of each window, its anchor, and whether the anchor run occurs again in the text."""
    short = min(ANCHOR_WORDS, window)
    at = np.full(len(words.hashes), np.iinfo(np.int64).max)
    first, hashes = words.windows(short)
    at[first] = hashes.view(np.int64)
    twice = np.zeros(len(at), bool)
    order = np.lexsort((at[first], words.text[first]))
    run, text = at[first][order], words.text[first][order]
    same = (run[1:] == run[:-1]) & (text[1:] == text[:-1])
    twice[first[order[1:][same]]] = True
    twice[first[order[:-1][same]]] = True

    span, reach = window - short + 1, 1
    least = at
    while reach < span:
        step = min(reach, span - reach)
        moved = np.concatenate([least[step:], np.full(min(step, len(least)), np.iinfo(np.int64).max)])[: len(least)]
        least = np.minimum(least, moved)
        reach += step
    start, whole = words.windows(window)
    again = set(at[twice].tolist())
    anchor = least[start]
    return start, whole.view(np.int64), anchor, np.isin(anchor, list(again)) if again else np.zeros(len(anchor), bool)


def _anchor_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = words_of(text_array(part, "text"))
            start, _, anchor, again = _anchors(words, window)
            pair = np.empty(len(start), [("text", np.int64), ("anchor", np.int64), ("times", np.int64)])
            pair["text"], pair["anchor"], pair["times"] = words.text[start], anchor, 1 + again
            changed = np.ones(len(pair), bool)
            changed[1:] = (pair["text"][1:] != pair["text"][:-1]) | (pair["anchor"][1:] != pair["anchor"][:-1])
            pair = np.unique(pair[changed])
            keys = part.column(part.schema.get_field_index(_KEY)).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[pair["text"]]), pa.array(pair["anchor"].copy()), pa.array(pair["times"].copy())],
                [_KEY, "anchor", "times"],
            )

    return rows


def _window_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = words_of(text_array(part, "text"))
            start, hashes, anchor, _ = _anchors(words, window)
            lists = part.column(part.schema.get_field_index("anchors"))
            chosen = np.column_stack([
                np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
                lists.flatten().to_numpy(),
            ])
            pairs = np.empty(len(chosen), [("text", np.int64), ("anchor", np.int64)])
            pairs["text"], pairs["anchor"] = chosen[:, 0], chosen[:, 1]
            own = np.empty(len(start), pairs.dtype)
            own["text"], own["anchor"] = words.text[start], anchor
            pairs.sort()
            spot = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            keep = pairs[spot] == own
            start, text = start[keep], own["text"][keep]
            keys = part.column(part.schema.get_field_index(_KEY)).to_numpy(zero_copy_only=False)
            copies = part.column(part.schema.get_field_index("copies")).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[keep]), pa.array(keys[text]), pa.array((start - words.bounds[text]).astype(np.int32)), pa.array(copies[text])],
                ["window", _KEY, "start", "copies"],
            )

    return rows


def _without(window: int):
    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept_text:string>")
    def without(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, first in zip(texts.cast(pa.large_binary()), starts):
            words = (text.as_py() or b"").split()
            total = len(words)
            if first.is_valid:
                change = np.zeros(total + 1, np.int32)
                at = first.values.to_numpy()
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            rows.append((total, total - len(words), b" ".join(words).decode()))
        total, removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept_text"],
        )

    return without


def repeated_windows(docs: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """First words of the repeated windows of each distinct text: ``__key`` (its hash) and ``__starts``."""
    texts = docs.select(F.xxhash64(text).alias(_KEY), F.col(text).alias("text")).filter("text is not null")
    anchors = texts.mapInArrow(_anchor_rows(window), f"{_KEY} bigint, anchor bigint, times bigint")
    common = anchors.groupBy("anchor").agg(F.sum("times").alias("times")).filter("times > 1").select("anchor")
    lists = anchors.select(_KEY, "anchor").join(common, "anchor").groupBy(_KEY).agg(F.collect_set("anchor").alias("anchors"))
    distinct = texts.groupBy(_KEY).agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    windows = saved(
        distinct.join(lists, _KEY).mapInArrow(_window_rows(window), f"window bigint, {_KEY} bigint, start int, copies bigint"),
        "windows",
    )
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("times")).filter("times > 1").select("window")
    return windows.join(repeated, "window").groupBy(_KEY).agg(F.collect_list("start").alias(_STARTS))


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one space).

    A null or empty text has no words; a text shorter than a window keeps all of
    its words. Rows with equal texts are each other's repeats. Existing columns
    of these three names are replaced.
    """
    found = repeated_windows(docs, text, window)
    rows = docs.withColumn(_KEY, F.xxhash64(text)).join(found, _KEY, "left")
    rows = rows.withColumn(_RESULT, _without(window)(F.col(text), F.col(_STARTS)))
    return rows.withColumns({c: F.col(_RESULT)[c] for c in ("n_words", "n_removed", "kept_text")}).drop(_KEY, _STARTS, _RESULT)
