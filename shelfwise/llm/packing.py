"""Packing of tokenized texts into training sequences of a controlled mixture.

Every source with a sizeable share of the corpus has a queue; all others share
one. There, short pieces of their texts are ordered by their relative position
in their source, so that each small source gives a piece every few sequences,
as often as its share asks for. Sequences are filled by deficit round-robin: each queue gives its share of
every sequence, and what whole tokens leave over is carried to the next. The
carried amounts have a closed form, floor(tokens so far x share), so any piece
of any queue can be placed without looking at the others, and tasks need only
know where their part of each queue starts. All sequences hold the corpus's
token proportions, and only the last one can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved
from shelfwise.llm.token_ids import LowerCaseIds
from shelfwise.llm.words import slices

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: A source with at least one in so many of all tokens has its own queue.
QUEUES = 256
#: Tokens of the shared queue that are put in order at a time.
SHARED_TOKENS = 1 << 20
#: Bytes of text that are tokenized at a time.
SLICE_BYTES = 1 << 22
#: Texts that are cut at a time.
CUT_ROWS = 256


@lru_cache(maxsize=1)
def _encoder(definition: str, end: int) -> LowerCaseIds:
    return LowerCaseIds(definition, end)


def _tokenized(definition: str, end: int):
    """Token ids of each text with the end token, and how many tokens of its source the task gave before."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition, end)
        given: dict[str | None, int] = {}
        part = TaskContext.get().partitionId()
        for batch in slices(batches, "text", SLICE_BYTES):
            key, texts, sources = (batch.column(batch.schema.get_field_index(c)) for c in ("key", "text", "source"))
            ids = encoder.encode(texts)
            size = np.asarray(pc.binary_length(ids)) // 4
            before = []
            for source, n in zip(sources.to_pylist(), size.tolist()):
                before.append(given.get(source, 0))
                given[source] = before[-1] + n
            yield pa.RecordBatch.from_arrays(
                [key, ids.cast(pa.binary()), sources, pa.array([part] * len(ids), pa.int32()), pa.array(size, pa.int64()), pa.array(before, pa.int64())],
                ["key", "ids", "source", "part", "size", "before"],
            )

    return rows


@dataclass
class Mixture:
    """Places of queue tokens in sequences that all have the same token proportions.

    The first queue may be of any size; the others have a token for every sequence.
    """

    totals: list[int]
    length: int = SEQUENCE_TOKENS

    def __post_init__(self) -> None:
        self.upto = [0]
        for total in self.totals:
            self.upto.append(self.upto[-1] + total)

    def _given(self, sequence: int, queues: int) -> int:
        """Tokens that the first ``queues`` queues give to all sequences before this one."""
        return min(sequence * self.length, self.upto[-1]) * self.upto[queues] // self.upto[-1]

    def pieces(self, queue: int, start: int, stop: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut queue tokens start..stop: (first token, end, sequence, place in the sequence) of each piece."""

        def own(number: int) -> int:
            """Tokens of this queue in all sequences before the numbered one."""
            return self._given(number, queue + 1) - self._given(number, queue)

        while start < stop:
            # The last sequence that can hold the token; rounding may have put it into the one before.
            sequence = ((start + 1) * self.upto[-1] - 1) // (self.totals[queue] * self.length)
            while (begin := own(sequence)) > start:
                sequence -= 1
            end = min(stop, own(sequence + 1))
            lower = self._given(sequence + 1, queue) - self._given(sequence, queue)
            yield start, end, sequence, lower + start - begin
            start = end


def _cut(mixture: Mixture):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, CUT_ROWS) for whole in batches for at in range(0, whole.num_rows, CUT_ROWS)):
            ids, *places = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("ids", "queue", "first", "skipped", "size"))
            row, start, cut, total, sequence, offset = [], [], [], [], [], []
            for i, (text, own, at, skipped, size) in enumerate(zip(ids, *places)):
                for a, b, number, place in mixture.pieces(own, at, at + len(text) // 4):
                    row.append(i)
                    start.append(skipped + a - at)
                    cut.append(text[4 * (a - at) : 4 * (b - at)])
                    total.append(size)
                    sequence.append(number)
                    offset.append(place)
            keys = batch.column(batch.schema.get_field_index("key")).take(pa.array(row, pa.int64()))
            numbers = [pa.array(x, pa.int64()) for x in (start, total, sequence, offset)]
            yield pa.RecordBatch.from_arrays([keys, pa.array(cut, pa.binary()), *numbers], ["key", "ids", "start", "doc_tokens", "sequence_id", "offset"])

    return rows


def _shared_queue(tokens: DataFrame, piece: int, total: int) -> DataFrame:
    """Pieces of all texts in ``tokens`` with their places in a queue that mixes their sources evenly.

    ``tokens`` has the place of each text in its source as ``at``, and the source's size as ``of``.
    """
    ranges = total // SHARED_TOKENS + 1
    skipped = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(piece).cast("long")))
    length = F.least(F.lit(piece), F.col("size") - F.col("skipped"))
    # Each source starts at a point of its own, or those with one piece would all come first.
    phase = F.pmod(F.xxhash64("source"), F.lit(1 << 30)) / (1 << 30)
    order = (F.col("at") + F.col("skipped") + phase * F.col("length")) / F.col("of")

    def ordered(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("length", length).withColumn("order", order)
        return rows.withColumn("range", F.least(F.floor(F.col("order") * ranges), F.lit(ranges - 1)))

    sizes = ordered(tokens.select("source", "size", "at", "of", skipped.alias("skipped"))).groupBy("range").agg(F.sum("length").alias("n"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    cut = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(piece).cast("long")),
        lambda x: F.struct(x.alias("skipped"), F.substring("ids", (4 * x + 1).cast("int"), F.lit(4 * piece)).alias("ids")),
    )
    pieces = ordered(tokens.select("key", "source", "size", "at", "of", F.explode(cut).alias("piece")).select("key", "source", "size", "at", "of", "piece.*"))
    before = Window.partitionBy("range").orderBy("order", "source", "at", "skipped").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("length").over(before), F.lit(0))).join(begins, "range")
    return pieces.select("key", "ids", F.lit(0).alias("queue"), (F.col("begin") + F.col("before")).alias("first"), "skipped", "size")


def pack(
    docs: DataFrame, definition: str, text: str = "text", source: str = "source", key: str = "doc_id", length: int = SEQUENCE_TOKENS, end: int = END_TOKEN
) -> DataFrame:
    """Pieces of all texts: ``key``, ``ids`` (little-endian 32-bit), ``start`` in its text's tokens,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    ``definition`` is the text of a tokenizers JSON file that lower-cases texts and
    whose tokens never reach over a space or newline. Each text is followed by ``end``; a null text counts as empty,
    a null source as a source. Sequences are numbered from 0 and hold exactly
    ``length`` tokens, except the last.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"))
    kind = rows.schema["key"].dataType.simpleString()
    tokens = saved(
        rows.mapInArrow(_tokenized(definition, end), f"key {kind}, ids binary, source string, part int, size bigint, before bigint"), "tokens"
    )
    parts = tokens.groupBy("source", "part").agg(F.sum("size").alias("tokens"))
    by_source = Window.partitionBy("source")
    begin = F.coalesce(F.sum("tokens").over(by_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = saved(parts.select(F.col("source").alias("from"), F.col("part").alias("task"), begin.alias("begin"), F.sum("tokens").over(by_source).alias("of")), "source-parts")
    whole = tokens.agg(F.sum("size")).first()[0] or 0
    # A queue of its own needs a token for every sequence.
    is_large = F.col("of") * min(QUEUES, length) >= whole
    large = sorted(parts.filter(is_large).select("from", "of").distinct().collect(), key=lambda r: (r["from"] is not None, r["from"]))
    shared = whole - sum(r["of"] for r in large)
    mixture = Mixture([shared, *(r["of"] for r in large)], length)
    number = F.lit(0)
    for i, r in enumerate(large, 1):
        number = F.when(F.col("source").eqNullSafe(F.lit(r["from"])), i).otherwise(number)
    texts = tokens.join(parts, F.col("source").eqNullSafe(F.col("from")) & (F.col("part") == F.col("task")))
    texts = texts.withColumn("at", F.col("begin") + F.col("before"))
    placed = texts.filter(is_large).select("key", "ids", number.alias("queue"), F.col("at").alias("first"), F.lit(0).cast("long").alias("skipped"), "size")
    if shared:
        placed = placed.unionByName(_shared_queue(texts.filter(~is_large), max(1, length // QUEUES), shared))
    pieces = placed.mapInArrow(_cut(mixture), f"key {kind}, ids binary, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint")
    return pieces.withColumnRenamed("key", key)
