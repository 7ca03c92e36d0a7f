"""Packing of whole texts into as few training sequences as possible.

Only the sizes of texts decide where they go, and there are at most as many
sizes as a sequence has tokens. So the packing is planned once for the counts
of each size, whatever the number of texts: texts above a third of a sequence
are matched greedily, the largest with the largest that still fits, at most two
to a sequence; smaller ones then go where they leave the least room. A text
finds its place in the plan by its number among the texts of its size.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved
from shelfwise.llm.token_ids import ByteLevelIds
from shelfwise.llm.words import slices

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Texts that are cut at a time.
CUT_ROWS = 256
#: Sequences with one full piece are numbered by task and place, above all planned ones.
TASK_SEQUENCES = 1 << 32

#: Bytes of text that are tokenized at a time.
SLICE_BYTES = 1 << 22


@lru_cache(maxsize=1)
def _encoder(definition: str, end: int) -> ByteLevelIds:
    return ByteLevelIds(definition, end)


def _tokenized(definition: str, end: int, length: int):
    """Ids of each text with the end token; the size of its first piece if that is short, and its number among those of its size."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition, end)
        part = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        full = part * TASK_SEQUENCES
        for batch in slices(batches, "text", SLICE_BYTES):
            ids = encoder.encode(batch.column(batch.schema.get_field_index("text")))
            sizes = np.asarray(pc.binary_length(ids)) // 4
            number = []
            for short in (sizes % length).tolist():
                number.append(seen[short])
                seen[short] += 1
            fulls = np.cumsum(sizes // length)
            columns = [
                batch.column(batch.schema.get_field_index("key")), ids.cast(pa.binary()), pa.array([part] * len(ids), pa.int32()),
                pa.array(sizes % length, pa.int32()), pa.array(number, pa.int64()), pa.array(full + fulls - sizes // length, pa.int64()),
            ]
            full += int(fulls[-1])
            yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "part", "short", "number", "first_full"])

    return rows


class Plan:
    """Places for texts of which only the number of each size is known.

    ``counts`` maps sizes below ``length`` to numbers of texts. The texts numbered
    from ``numbers[i]`` of size ``sizes[i]`` go, one each, into the sequences from
    ``sequences[i]``, at ``offsets[i]``. Sequences filled alike are kept as ranges,
    so the plan has some thousand rows at most.
    """

    def __init__(self, counts: dict[int, int], length: int = SEQUENCE_TOKENS):
        self.length = length
        self.total = 0
        self._left = dict(counts)
        self._placed: Counter[int] = Counter()
        self._rows: list[tuple[int, int, int, int]] = []
        self._room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # ranges of sequences by free tokens
        self._gaps: list[int] = []
        self._match_large()
        self._fit_small()
        self.sizes, self.numbers, self.sequences, self.offsets = np.array(sorted(self._rows), np.int64).reshape(-1, 4).T

    def _open(self, n: int) -> None:
        """Add ``n`` empty sequences."""
        self._free(self.length, self.total, n)
        self.total += n

    def _free(self, gap: int, start: int, n: int) -> None:
        if not self._room[gap]:
            insort(self._gaps, gap)
        self._room[gap].append((start, n))

    def _fill(self, size: int, gap: int, most: int) -> int:
        """Put up to ``most`` texts of the size into sequences of one range with this gap; returns how many."""
        start, n = self._room[gap].pop()
        if not self._room[gap]:
            self._gaps.remove(gap)
        used = min(n, most)
        if used < n:
            self._free(gap, start + used, n - used)
        self._rows.append((size, self._placed[size], start, self.length - gap))
        self._placed[size] += used
        self._left[size] -= used
        self._free(gap - size, start, used)
        return used

    def _match_large(self) -> None:
        large = sorted((s for s, n in self._left.items() if n and 3 * s > self.length), reverse=True)
        for size in large:
            for partner in (s for s in large if s <= min(size, self.length - size)):
                pairs = self._left[size] // 2 if partner == size else min(self._left[size], self._left[partner])
                if pairs:
                    self._open(pairs)
                    self._fill(size, self.length, pairs)
                    self._fill(partner, self.length - size, pairs)
            if self._left[size]:
                self._open(self._left[size])
                self._fill(size, self.length, self._left[size])

    def _fit_small(self) -> None:
        for size in sorted((s for s, n in self._left.items() if n), reverse=True):
            while self._left[size]:
                gap = next((g for g in self._gaps if g >= size), None)
                if gap is None:
                    self._open(-(-self._left[size] // (self.length // size)))
                else:
                    self._fill(size, gap, self._left[size])

    def places(self, sizes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each text, given its size and its number among the texts of that size."""
        first = np.searchsorted(self.sizes, sizes, "left")
        row = np.zeros(len(sizes), np.int64)
        for size in np.unique(sizes):
            own = sizes == size
            stop = np.searchsorted(self.sizes, size, "right")
            row[own] = first[own] + np.searchsorted(self.numbers[first[own][0] : stop], numbers[own], "right") - 1
        return self.sequences[row] + numbers - self.numbers[row], self.offsets[row]


def _cut(plan: Broadcast):
    """Cut each text into pieces and give each its sequence and offset."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = plan.value.length
        for batch in (whole.slice(at, CUT_ROWS) for whole in batches for at in range(0, whole.num_rows, CUT_ROWS)):
            short, number, first_full = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in ("short", "number", "first_full"))
            sequences, offsets = np.zeros(len(short), np.int64), np.zeros(len(short), np.int64)
            is_short = short > 0
            if is_short.any():
                sequences[is_short], offsets[is_short] = plan.value.places(short[is_short], number[is_short])
            row, piece, start, cut, sequence, offset = [], [], [], [], [], []
            for i, text in enumerate(batch.column(batch.schema.get_field_index("ids")).to_pylist()):
                starts = [0] * bool(short[i]) + list(range(short[i], len(text) // 4, length))
                stops = [*starts[1:], len(text) // 4]
                fulls = [plan.value.total + first_full[i] + k for k in range(len(text) // 4 // length)]
                row += [i] * len(starts)
                piece += range(len(starts))
                start += starts
                cut += [text[4 * a : 4 * b] for a, b in zip(starts, stops)]
                sequence += [sequences[i]] * bool(short[i]) + fulls
                offset += [offsets[i]] * bool(short[i]) + [0] * len(fulls)
            keys = batch.column(batch.schema.get_field_index("key")).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(cut, pa.binary()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                ["key", "piece", "start", "ids", "sequence_id", "offset"],
            )

    return rows


def pack_whole_texts(
    docs: DataFrame, definition: str, text: str = "text", key: str = "doc_id", length: int = SEQUENCE_TOKENS, end: int = END_TOKEN
) -> DataFrame:
    """Pieces of all texts: ``key``, ``piece``, ``start`` in its text's tokens, ``ids`` (little-endian 32-bit),
    ``sequence_id`` and ``offset`` in the sequence.

    ``definition`` is the text of a byte-level BPE tokenizer's JSON file. Each text
    is followed by ``end``; a null text counts as empty, a row without a key keeps
    its place, and an empty table gives no pieces. Texts of up to ``length`` tokens
    stay whole; longer ones are cut so that only their first piece can be shorter
    than a sequence. Sequence numbers are unique, not gapless.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    tokens = saved(
        rows.mapInArrow(_tokenized(definition, end, length), f"key {kind}, ids binary, part int, short int, number bigint, first_full bigint"), "whole-tokens"
    )
    parts = saved(tokens.groupBy("short", "part").agg(F.count("*").alias("n")), "whole-sizes")
    counts = {r["short"]: r["n"] for r in parts.filter("short > 0").groupBy("short").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(Plan(counts, length))
    earlier = Window.partitionBy("short").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("short", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    placed = tokens.join(begins, ["short", "part"]).select("key", "ids", "short", (F.col("begin") + F.col("number")).alias("number"), "first_full")
    pieces = placed.mapInArrow(_cut(plan), f"key {kind}, piece int, start bigint, ids binary, sequence_id bigint, offset bigint")
    return pieces.withColumnRenamed("key", key)
