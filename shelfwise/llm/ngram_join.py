"""Exact Jaccard join of texts on word n-grams, and the groups it links.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
threshold. No link between different texts is lost, and pairs are never listed:
the result names each text's connected component.

1. Equal sets count once, under a 64-bit hash of the set (two different sets
   share one with probability 2**-64).
2. A global order of n-grams puts rare ones first. Linked sets share an n-gram
   among the first of both in any such order, so sets without a shared one
   there are alone. To count n-grams once only, those with hashes in the lowest
   third come first, ordered by count; a set's first quarter lies in them.
3. Sets connected by shared first n-grams form candidate groups. Large groups
   are grouped again by the same rule with all their n-grams counted. Each is joined
   in one task with a prefix tree over its sets, most frequent n-grams first:
   a walk shares the overlap of common prefixes and leaves a branch once the
   remaining n-grams can't reach the threshold, or once it only leads to sets
   already linked with the current one.
4. Groups larger than a block are cut into blocks that all contain the group's
   first set. Sets that don't end up in the group's largest component are cut
   into blocks of their own in a second step. Each of these meets every other
   block in a task of its own, so every pair is either compared or already
   connected, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.filters import filter_words, may_hold
from shelfwise.llm.storage import saved
from shelfwise.llm.words import mix, shingle_sets, slices, text_array

WORDS = 5
PERCENT = 75
BLOCK_SETS = 4096
#: Candidate groups of more sets than this are cut further by a count of all their n-grams.
COUNTED_GROUP = 64
FILTER_BITS = 1 << 26
_LOW = (1 << 64) // 3


def _set_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _first_length(size: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams of a set must be looked at to meet one shared with any linked set."""
    return size - (size * percent + 99) // 100 + 1


def _set_column(words: int):
    @F.arrow_udf("struct<node:bigint,size:bigint,low:bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            hashes, bounds = shingle_sets(text_array(part, "text"), words)
            low = np.concatenate([[0], np.cumsum(hashes < _LOW)])[bounds]
            for column, values in zip(columns, (_set_hashes(hashes, bounds), np.diff(bounds), np.diff(low))):
                column.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["node", "size", "low"])

    return sets


def _first_grams(words: int, percent: int):
    """n-grams that can be among the first of each set, once per set and task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches, "text"):
            hashes, bounds = shingle_sets(text_array(part, "text"), words)
            nodes, size = _set_hashes(hashes, bounds), np.diff(bounds)
            low = np.diff(np.concatenate([[0], np.cumsum(hashes < _LOW)])[bounds])
            take = np.minimum(size, np.maximum(low, _first_length(size, percent)))
            for i, node in enumerate(nodes.tolist()):
                if node in seen:
                    take[i] = 0
                seen.add(node)
            owner = np.repeat(np.arange(len(size)), size)
            keep = np.arange(len(hashes)) - bounds[owner] < take[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[keep].view(np.int64)), pa.array(nodes[owner[keep]])], ["gram", "node"]
            )

    return rows


def _whole_sets(words: int):
    """The set of each text with its hash; texts whose set is not the expected one are left out."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, bounds = shingle_sets(text_array(part, "text"), words)
            grams = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
            node, component, n = (part.column(part.schema.get_field_index(c)) for c in ("node", "component", "n"))
            found = pa.RecordBatch.from_arrays([node, component, n, grams], ["node", "component", "n", "grams"])
            yield found.filter(pa.array(_set_hashes(hashes, bounds) == node.to_numpy()))

    return rows


class PrefixTree:
    """Sets as sorted runs of numbers in a tree whose branches share common beginnings.

    Sets are known by their places in ``parent``, which names an earlier set that
    each is already connected with, or itself. ``link`` connects a set with every
    stored set that reaches the threshold, either directly or through sets they
    are both connected with.
    """

    def __init__(self, n_grams: int, percent: int, parent: list[int]):
        self.percent = percent
        self.inside = np.zeros(n_grams, bool)
        self.parent = parent
        self.runs: list[np.ndarray] = [np.zeros(0, np.int64)]
        self.children: list[dict[int, int]] = [{}]
        self.below: list[set[int]] = [set()]
        self.ends: list[int] = [-1]

    def root(self, item: int) -> int:
        while self.parent[item] != item:
            self.parent[item] = self.parent[self.parent[item]]
            item = self.parent[item]
        return item

    def _linked(self, shared: int, size: int, other: int) -> bool:
        return 100 * shared >= self.percent * (size + other - shared)

    def link(self, item: int, grams: np.ndarray) -> None:
        size = len(grams)
        self.inside[grams] = True
        stack = [(0, 0, 0)]
        while stack:
            node, shared, length = stack.pop()
            groups = {self.root(i) for i in self.below[node]}
            self.below[node] = groups
            if groups <= {self.root(item)}:
                continue
            run = self.runs[node]
            if len(run):
                shared += int(np.count_nonzero(self.inside[run]))
                length += len(run)
                passed = int(np.searchsorted(grams, run[-1], "right"))
                # Even if all that is left of the new set is shared and nothing else is added.
                if not self._linked(shared + size - passed, size, length + size - passed):
                    continue
            if self.ends[node] >= 0 and self._linked(shared, size, length):
                self.parent[self.root(self.ends[node])] = self.root(item)
            inside, outside = [], []
            for first, child in self.children[node].items():
                (inside if self.inside[first] else outside).append((child, shared, length))
            stack += outside + inside
        self.inside[grams] = False

    def _new(self, run: np.ndarray, children: dict[int, int], below: set[int], end: int) -> int:
        self.runs.append(run)
        self.children.append(children)
        self.below.append(below)
        self.ends.append(end)
        return len(self.runs) - 1

    def store(self, item: int, grams: np.ndarray) -> None:
        node = 0
        while True:
            self.below[node].add(item)
            if not len(grams):
                self.ends[node] = item
                return
            child = self.children[node].get(int(grams[0]))
            if child is None:
                self.children[node][int(grams[0])] = self._new(grams, {}, {item}, item)
                return
            run = self.runs[child]
            n = min(len(run), len(grams))
            differ = np.flatnonzero(run[:n] != grams[:n])
            same = int(differ[0]) if len(differ) else n
            if same < len(run):
                rest = self._new(run[same:], self.children[child], set(self.below[child]), self.ends[child])
                self.runs[child], self.children[child], self.ends[child] = run[:same], {int(run[same]): rest}, -1
            node, grams = child, grams[same:]


def _join_block(nodes: np.ndarray, parts: list[int], hosts: list[bool], sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The name of each set's component among the sets of one block.

    Sets of the same part are connected already. Where some sets are hosts, only
    pairs of a host and another set are compared.
    """
    every, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(every), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(every))
    ranks = np.split(rank[place], np.cumsum([len(s) for s in sets])[:-1])
    first: dict[int, int] = {}
    tree = PrefixTree(len(every), percent, [first.setdefault(part, i) for i, part in enumerate(parts)])
    for i in sorted(range(len(nodes)), key=lambda i: not hosts[i]):
        grams = np.sort(ranks[i])
        if not hosts[i]:
            tree.link(i, grams)
        if hosts[i] or not any(hosts):
            tree.store(i, grams)
    return nodes[[tree.root(i) for i in range(len(nodes))]]


def _joined_blocks(percent: int):
    """Join the blocks of a partition one after another; its rows are sorted by block."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[int, bool, np.ndarray]] = {}
        block = None

        def joined() -> pa.RecordBatch:
            nodes = np.fromiter(held, np.int64, len(held))
            parts, hosts, sets = map(list, zip(*held.values()))
            return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(_join_block(nodes, parts, hosts, sets, percent))], ["a", "b"])

        for batch in batches:
            group, number, node, part, host = (
                batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("component", "block", "node", "part", "host")
            )
            grams = batch.column(batch.schema.get_field_index("grams"))
            for i, at in enumerate(zip(group, number)):
                if at != block and held:
                    yield joined()
                    held = {}
                block = at
                held[node[i]] = part[i], host[i], grams[i].values.to_numpy().copy()
        if held:
            yield joined()

    return rows


def _join(blocks: DataFrame, percent: int) -> DataFrame:
    """Links found inside each block, as one link from every set to its component's name."""
    rows = blocks.select("component", "block", "node", "part", "host", "grams").repartition("component", "block").sortWithinPartitions("component", "block")
    return rows.mapInArrow(_joined_blocks(percent), "a bigint, b bigint")


def _meetings(parts: DataFrame, block: int) -> DataFrame:
    """Blocks in which the sets outside the largest part of each group meet all others of the group.

    ``parts`` has the ``component`` and ``part`` of each ``node``. Sets outside come in blocks with the lowest
    numbers, the largest part in the blocks after them. Each block of the former meets itself and every other one.
    """
    counts = parts.groupBy("component", "part").count()
    main = counts.groupBy("component").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.max("count").alias("most"), F.sum("count").alias("n"))
    main = main.filter("n > most").select("component", "main", F.ceil((F.col("n") - F.col("most")) / block).alias("outside"), F.ceil(F.col("most") / block).alias("inside"))
    is_main, draw = F.col("part") == F.col("main"), F.xxhash64("node")
    number = F.when(is_main, F.col("outside") + F.pmod(draw, "inside")).otherwise(F.pmod(draw, "outside"))
    every = F.col("outside") + F.col("inside")
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.when(is_main, F.col("outside")).otherwise(every) - 1))
    rows = parts.join(main, "component").select("component", "node", "part", number.alias("number"), every.alias("every"), met.alias("met"))
    pair = F.least("number", "met") * F.col("every") + F.greatest("number", "met")
    return rows.select("component", "node", "part", (F.col("number") > F.col("met")).alias("host"), pair.alias("block"))


def _groups(grams: DataFrame, sizes: DataFrame, counted: Column, percent: int) -> DataFrame:
    """``node`` and ``component`` of sets that share one of their first n-grams with another set.

    ``grams`` has a row per ``node`` and ``gram``. Those that ``counted`` marks must be complete; they come
    first, by count, and ``sizes`` has their number in ``low``. The others follow in order of their hashes.
    """
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    place = F.struct((~counted).alias("late"), F.when(counted, F.col("n")).alias("n"), (F.col("gram") < 0).alias("high"), "gram")
    shared = grams.join(counts, "gram").groupBy("node").agg(F.sort_array(F.collect_set(place)).alias("shared"))
    # n-grams that no other set has come before all shared ones.
    first = f"size - (size * {percent} + 99) div 100 + 1 - (low - size(filter(shared, x -> not x.late)))"
    first = shared.join(sizes, "node").select("node", F.expr(f"slice(shared, 1, cast(greatest(0, {first}) as int)).gram").alias("first"))
    first = saved(first.select("node", F.explode("first").alias("gram")), "first-grams")
    centre = first.groupBy("gram").agg(F.min("node").alias("b"))
    links = first.join(centre, "gram").select(F.col("node").alias("a"), "b").filter("a <> b").distinct()
    return connected_components(saved(links, "gram-links"))


def _sized(groups: DataFrame) -> DataFrame:
    """``groups`` with the number of sets in each as ``n``."""
    return groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component")


def _linked_sets(texts: DataFrame, found: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """``node`` and ``component`` of the sets that link with another one; others may be missing or alone.

    ``texts`` has ``key`` and ``text``; ``found`` has the ``node``, ``size`` and ``low`` of each one's set.
    """
    sizes = found.filter("size > 0").groupBy("node").agg(F.first("size").alias("size"), F.first("low").alias("low"), F.min("key").alias("key"))
    sizes = saved(sizes, "set-sizes")
    grams = texts.select("text").mapInArrow(_first_grams(words, percent), "gram bigint, node bigint")
    groups = saved(_sized(_groups(grams, sizes, (F.col("gram") >= 0) & (F.col("gram") < _LOW), percent)), "set-groups")
    # One text stands for each set. Where keys repeat, further texts come along; the joins below leave them out.
    chosen = saved(sizes.join(groups, "node").select(F.col("key").alias("chosen"), "node", "component", "n"), "chosen-texts")
    # A filter keeps nearly all other texts from being shuffled; it decides nothing. With the shuffle,
    # the filter's and the sets' Python workers don't take memory at the same time.
    may_be = may_hold(filter_words(chosen, "chosen", FILTER_BITS, least=1), F.col("key"), FILTER_BITS)
    whole = texts.filter(may_be).join(chosen.hint("merge"), F.col("key").eqNullSafe(F.col("chosen"))).select("text", "node", "component", "n")
    sets = saved(whole.mapInArrow(_whole_sets(words), "node bigint, component bigint, n bigint, grams array<bigint>"), "sets")

    # Passages that many texts share can connect unlike ones; a count of all their n-grams tells them apart.
    large = sets.filter(F.col("n") > COUNTED_GROUP).select("node", "grams")
    size = F.size("grams").cast("long")
    finer = _groups(large.select("node", F.explode("grams").alias("gram")), large.select("node", size.alias("size"), size.alias("low")), F.lit(True), percent)
    finer = saved(_sized(finer), "set-groups")
    blocks = F.ceil(F.col("n") / block).cast("int").alias("blocks")
    groups = groups.filter(F.col("n") <= COUNTED_GROUP).unionByName(finer).select("node", "component", blocks)

    sets = sets.filter(F.col("n") <= COUNTED_GROUP).unionByName(large.join(finer, "node")).select("node", "component", "grams", blocks)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    is_first = F.col("node") == F.col("component")
    blocks = sets.withColumn("block", F.explode(F.when(is_first, all_blocks).otherwise(F.array(own))))
    links = saved(_join(blocks.withColumns({"part": F.col("node"), "host": F.lit(False)}), percent), "set-links")
    large = groups.filter("blocks > 1").select("node", "component")
    if not large.isEmpty():
        parts = saved(large.join(connected_components(links).withColumnRenamed("component", "part"), "node"), "set-parts")
        again = sets.select("node", "grams").join(_meetings(parts, block), "node")
        links = links.unionByName(saved(_join(again, percent), "set-links"))
    return connected_components(links)


def _grouped(docs: DataFrame, text: str, key: str, words: int, percent: int, block: int) -> DataFrame:
    """``key``, ``node`` (hash of its set), ``n_shingles`` and ``component_id`` of each row."""
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = saved(texts.select("key", _set_column(words)("text").alias("s")).select("key", "s.*"), "text-sets")
    components = _linked_sets(texts.filter("text is not null"), found, words, percent, block)
    rows = found.select("key", "node", F.col("size").alias("n_shingles"))
    alone = rows.filter("n_shingles = 0").withColumn("component_id", F.col("key"))
    rows = rows.filter("n_shingles > 0").join(components, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = rows.groupBy("group").agg(F.min("key").alias("component_id"))
    return rows.join(smallest, "group").select("key", "node", "n_shingles", "component_id").unionByName(alone)


def near_duplicate_groups(
    docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS, percent: int = PERCENT, block: int = BLOCK_SETS
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` (size of its set) and ``component_id``.

    ``component_id`` is the smallest id reachable over links. Texts are
    lower-cased (A-Z); a text with fewer words than an n-gram has its whole
    sequence as its one n-gram. A null text or one without words links with
    nothing and is its own component.
    """
    return _grouped(docs, text, key, words, percent, block).select(F.col("key").alias(key), "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS, percent: int = PERCENT, block: int = BLOCK_SETS
) -> DataFrame:
    """``docs`` with one row left of each linked group, the one with the smallest id, all columns as they were.

    Rows without words all stay. Where an id repeats, each of its rows is judged by its own text.
    """
    groups = saved(_grouped(docs, text, key, words, percent, block), "near-duplicates")
    goes = ~F.col("key").eqNullSafe(F.col("component_id"))
    gone = groups.filter(goes).select(F.col("key").alias("__key"), F.col("node").alias("__gone")).distinct()
    kept = docs.join(gone, F.col(key) == F.col("__key"), "left_anti")
    mixed = saved(groups.groupBy(F.col("key").alias("__key")).agg(F.bool_or(goes).alias("some"), F.bool_and(goes).alias("all")).filter("some and not all"), "mixed-ids")
    if mixed.isEmpty():
        return kept
    others = docs.join(mixed, F.col(key) == F.col("__key"), "left_semi").withColumn("__node", _set_column(words)(text)["node"])
    others = others.join(gone, (F.col(key) == F.col("__key")) & (F.col("__node") == F.col("__gone")), "left_anti")
    return kept.unionByName(others.drop("__node"))
