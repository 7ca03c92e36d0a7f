"""Prefix trie of conversations: which ones begin with the same turns.

Turns become hashes, and a conversation a row of them. Rows are dealt to shards
by ranges of their order, so that all conversations with a common beginning
are neighbours. In a shard, numpy sorts the padded rows; where a column or one
before it changes from row to row, a node starts, and sums over the rows between
two starts describe the node. All these sums add up over shards, so the few
nodes that reach over a border are put together from their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved

#: Turns of all conversations in a shard, about.
SHARD_TURNS = 1 << 20
#: Turns compared at a time.
COLUMNS = 16
#: Hashes of a turn: two, as one is not enough to tell very many turns apart.
HASHES = 2
PADDING = np.iinfo(np.int64).min

NODES = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint"
PARTS = f"{NODES}, shared bigint, before bigint, border binary, parent_border binary, shard int, ends array<bigint>"


class Trie(NamedTuple):
    """``nodes`` of a trie, and the conversations that end at each as ``ends``.

    A node is known by its depth and its smallest conversation. ``ends`` has
    ``members`` in ascending lists, which ``shard`` puts in order.
    """

    nodes: DataFrame
    ends: DataFrame


class _Rows:
    """Conversations of different lengths as rows of turn hashes."""

    def __init__(self, hashes: pa.Array, sizes: pa.Array):
        self.hashes = np.asarray(hashes.flatten())
        self.length = np.asarray(hashes.value_lengths(), np.int64) // HASHES
        self.end = np.cumsum(self.length)
        self.bytes = np.concatenate([[0], np.cumsum(np.asarray(sizes.flatten(), np.int64))])

    def bytes_of_first(self, rows: np.ndarray, turns: np.ndarray | int) -> np.ndarray:
        """Bytes of the first turns of each row."""
        start = self.end[rows] - self.length[rows]
        return self.bytes[start + turns] - self.bytes[start]

    def padded(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """The next COLUMNS turns of the rows after ``depth``."""
        place = HASHES * (self.end - self.length)[rows, None] + np.arange(HASHES * depth, HASHES * (depth + COLUMNS))
        inside = place < HASHES * self.end[rows, None]
        return np.where(inside, self.hashes[np.where(inside, place, 0)], PADDING) if len(self.hashes) else np.full(place.shape, PADDING)

    def order(self, rows: np.ndarray) -> np.ndarray:
        """The rows sorted by their turns; equal ones stay in order."""
        starts = np.zeros(len(rows), bool)
        starts[:1] = True
        depth = 0
        while True:
            # Only rows that equal a neighbour so far are to be sorted further.
            equal = ~starts
            equal[:-1] |= ~starts[1:]
            places = np.flatnonzero(equal)
            if not (self.length[rows[places]] > depth).any():
                return rows
            turns, group = self.padded(rows[places], depth), np.cumsum(starts)[places]
            sorted_ = np.lexsort((*turns.T[::-1], group))
            rows[places], turns = rows[places][sorted_], turns[sorted_]
            starts[places[1:]] |= (turns[1:] != turns[:-1]).any(axis=1)
            depth += COLUMNS

    def common(self, rows: np.ndarray) -> np.ndarray:
        """How many first turns each row but the first has in common with the one before it."""
        found = np.zeros(len(rows) - 1, np.int64)
        left, depth = np.arange(len(found)), 0
        shorter = np.minimum(self.length[rows[1:]], self.length[rows[:-1]])
        while len(left):
            differs = self.padded(rows[left], depth) != self.padded(rows[left + 1], depth)
            changed = np.logical_or.accumulate(differs.reshape(len(left), COLUMNS, HASHES).any(axis=2), axis=1)
            found[left] += (~changed).sum(axis=1)
            depth += COLUMNS
            left = left[~changed[:, -1] & (shorter[left] > depth)]
        return np.minimum(found, shorter)


def _borders(rows: _Rows, row: int, most: int) -> list[bytes]:
    """Names of the nodes with up to ``most`` first turns of a row, the same in every shard."""
    digest, start = hashlib.blake2b(digest_size=16), HASHES * (rows.end[row] - rows.length[row])
    names = [digest.digest()]
    for turn in range(most):
        digest.update(rows.hashes[start + HASHES * turn : start + HASHES * (turn + 1)].tobytes())
        names.append(digest.digest())
    return names


def _nodes(shard: pa.Table, neighbours: pa.Table) -> pa.Table:
    """Nodes of a shard's conversations, or their parts where they reach into the shards beside it."""
    beside = neighbours.to_pylist()[0]
    number = beside["shard"]
    others = pa.array([beside["previous"] or [], beside["next"] or []], pa.list_(pa.int64()))
    hashes = pa.concat_arrays([*shard["hashes"].cast(others.type).chunks, others])
    sizes = pa.concat_arrays([*shard["sizes"].cast(others.type).chunks, pa.array([[0] * (len(o) // HASHES) for o in others.to_pylist()], others.type)])
    rows, n = _Rows(hashes, sizes), len(shard)
    ids = np.asarray(shard["conv_id"].combine_chunks(), np.int64)
    order = rows.order(np.argsort(ids, kind="stable"))
    common = rows.common(np.concatenate([[n], order, [n + 1]]))
    if beside["previous"] is None:
        common[0] = -1
    if beside["next"] is None:
        common[-1] = -1
    borders = [_borders(rows, order[0], common[0]), _borders(rows, order[-1], common[-1])]
    ids, length, common, following = ids[order], rows.length[order], common[:-1], common[1:]
    is_leaf = following < length  # the last of equal conversations stands for them
    shared = rows.bytes_of_first(order, np.maximum(common, 0))

    found: list[pa.Table] = []
    active, node_of, least, border = np.arange(n), np.zeros(n, np.int64), np.zeros(1, np.int64), np.array([None], object)
    depth = 0
    while len(active):
        fresh = common[active] < depth
        fresh[0] = True
        start = np.flatnonzero(fresh)
        first = active[start]
        parents = node_of[first]
        inner = common[active] >= depth
        parent_least, parent_border = least[parents], border[parents]
        least = np.minimum.reduceat(ids[active], start)
        border = np.full(len(start), None, object)
        if common[active[0]] >= depth:
            border[0] = borders[0][depth]
        if following[-1] >= depth:
            border[-1] = borders[1][depth]
        ending = length[active] == depth
        ends = np.concatenate([[0], np.cumsum(np.add.reduceat(ending.astype(np.int64), start))])
        numbers = {
            "conv_id": least,
            "depth": np.full(len(start), depth),
            "parent_conv_id": pa.array(parent_least, pa.int64(), mask=np.full(len(start), depth == 0)),
            "n_convs": np.diff(np.append(start, len(active))),
            "n_children": np.add.reduceat(((length[active] > depth) & (common[active] <= depth)).astype(np.int64), start),
            "n_leaves": np.add.reduceat(is_leaf[active].astype(np.int64), start),
            "shared": np.add.reduceat(np.where(inner, shared[active], 0), start),
            "before": rows.bytes_of_first(order[first], max(depth - 1, 0)),
        }
        found.append(pa.table({k: pa.array(v, pa.int64()) for k, v in numbers.items()} | {
            "border": pa.array(border, pa.binary()),
            "parent_border": pa.array(parent_border, pa.binary()),
            "shard": pa.array([number] * len(start), pa.int32()),
            "ends": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[active[ending]], pa.int64())),
        }))
        node_of[active] = np.cumsum(fresh) - 1
        active = active[length[active] > depth]
        depth += 1
    return pa.concat_tables(found)


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's turn hashes and text sizes in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # No hash may equal the padding, which comes before all turns.
    hashes = [F.greatest(F.xxhash64(*c), F.lit(int(PADDING) + 1)).alias(f"h{i}") for i, c in enumerate([(role, text), (text, F.lit(1), role)])]
    parts = turns.select("conv_id", F.struct("turn", role.alias("role"), *hashes, F.octet_length(text).cast("bigint").alias("size")).alias("t"))
    lists = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    lists = conversations.select("conv_id").distinct().join(lists, "conv_id", "left").withColumn("t", F.coalesce("t", F.array()))
    return lists.select(
        "conv_id", F.flatten(F.transform("t", lambda t: F.array(t["h0"], t["h1"]))).alias("hashes"), F.transform("t", lambda t: t["size"]).alias("sizes")
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all beginnings of conversations, from the root, which has no turns.

    ``turns`` has conv_id, turn, role and text; ``conversations`` can name further
    ones without turns. Each node has its smallest conversation and its parent's
    (``conv_id``, ``parent_conv_id``; null for the root), its ``depth``, the number
    of conversations that begin so, its children and the childless nodes below it,
    itself included, and ``saved_bytes``: how much text storing every node of
    that subtree once saves.

    Turns are ordered by number, null first, then by role and a hash of the text. A
    null role or text counts as empty, rows without conv_id are left out, and an
    empty table has no nodes. A task holds about SHARD_TURNS turn hashes, or those of
    one longer conversation.
    """
    turns = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
    known = (conversations if conversations is not None else turns).filter("conv_id is not null")
    sequences = saved(_sequences(turns, known), "turn-hashes")
    shards = 1 + (sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0) // SHARD_TURNS
    ordered = saved(sequences.repartitionByRange(shards, "hashes", "conv_id").withColumn("shard", F.spark_partition_id()), "turn-shards")
    # One row per shard: the conversations that come right before and after it.
    by_shard = Window.orderBy("shard")
    edge = F.struct("hashes", "conv_id")
    edges = ordered.groupBy("shard").agg(F.min(edge)["hashes"].alias("low"), F.max(edge)["hashes"].alias("high"))
    edges = edges.select("shard", F.lag("high").over(by_shard).alias("previous"), F.lead("low").over(by_shard).alias("next"))
    parts = saved(ordered.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(_nodes, PARTS), "trie-parts")

    whole, torn = parts.filter("border is null"), parts.filter("border is not null")
    added = ["n_convs", "n_children", "n_leaves", "shared"]
    joined = torn.groupBy("border", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.first("before").alias("before"), F.first("parent_border").alias("parent_border"), *[F.sum(c).alias(c) for c in added]
    )
    joined = saved(joined, "trie-borders")
    columns = ["conv_id", "depth", *added, "before", "parent_border"]
    nodes = whole.select(*columns, "parent_conv_id").unionByName(joined.select(*columns, F.lit(None).cast("bigint").alias("parent_conv_id")))
    parents = joined.select(F.col("border").alias("parent_border"), F.col("conv_id").alias("joined_parent"))
    nodes = nodes.join(parents, "parent_border", "left").select(
        "conv_id", "depth", F.coalesce("joined_parent", "parent_conv_id").alias("parent_conv_id"), *added[:3],
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_bytes"),
    )
    names = joined.select("border", F.col("conv_id").alias("joined_id"))
    ends = parts.filter(F.size("ends") > 0).join(names, "border", "left")
    return Trie(nodes, ends.select(F.coalesce("joined_id", "conv_id").alias("conv_id"), "depth", "shard", F.col("ends").alias("members")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's members, whose lists follow each other."""
    node = digest = None
    names = ["conv_id", "depth", "ends_sha256"]

    def closed(done: list[tuple]) -> pa.RecordBatch:
        ids, depths, digests = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(depths, pa.int64()), pa.array(digests, pa.string())], names)

    for batch in batches:
        done = []
        for *own, members in zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("conv_id", "depth", "members"))):
            text = ",".join(map(str, members))
            if own == node:
                text = "," + text
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(text.encode())
        if done:
            yield closed(done)
    if node:
        yield closed([(*node, digest.hexdigest())])


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node, one list in memory at a time."""
    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard")
    return ordered.select("conv_id", "depth", "members").mapInArrow(_digests, "conv_id bigint, depth bigint, ends_sha256 string")
