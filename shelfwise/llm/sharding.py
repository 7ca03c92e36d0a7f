"""Contiguous minimax sharding: the smallest possible largest shard.

Rows that must stay together share a unit, a range of hashes. Units stand in
hash order with their sizes; a binary search finds the smallest capacity at
which filling one shard after another needs no more shards than asked for, and
the units are cut there. There are at most 2**UNIT_BITS units at any size of
input, so the search runs on one array inside a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved

UNIT_BITS = 15
#: Parts that the rows of one unit are numbered in, so that no group of copies has to meet in one task.
UNIT_PARTS = 64


def _filled(capacity: str) -> str:
    """SQL: number of shards filled one after another, and the first unit of each after the first."""
    return f"""aggregate(units, named_struct('shards', 1, 'filled', 0L, 'cuts', array_repeat(0L, 0)), (s, u) ->
        if(s.filled + u.size > {capacity},
           named_struct('shards', s.shards + 1, 'filled', u.size, 'cuts', s.cuts || array(u.unit)),
           named_struct('shards', s.shards, 'filled', s.filled + u.size, 'cuts', s.cuts)))"""


def minimax_cuts(units: DataFrame, shards: int) -> list[int]:
    """First unit of every shard but the first, for a table of ``unit`` and ``size`` (bigint)."""
    row = units.agg(F.sort_array(F.collect_list(F.struct("unit", "size"))).alias("units"))
    row = row.selectExpr("units", "aggregate(units, 0L, (s, u) -> s + u.size) as total", "coalesce(array_max(transform(units, u -> u.size)), 0L) as largest")
    search = f"""aggregate(sequence(1, 64), named_struct('low', greatest(largest, total div {shards}), 'high', total div {shards} + largest + 1),
        (r, i) -> if(r.low >= r.high, r, if({_filled('(r.low + r.high) div 2')}.shards <= {shards},
            named_struct('low', r.low, 'high', (r.low + r.high) div 2), named_struct('low', (r.low + r.high) div 2 + 1, 'high', r.high)))).low"""
    capacity = row.selectExpr(f"{search} as capacity").first()["capacity"]
    return list(row.selectExpr(f"{_filled(f'{capacity}L')}.cuts as cuts").first()["cuts"])


def assign_shards(rows: DataFrame, size: Column | str, together: Column | str, key: Column | str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Rows with equal ``together`` share a shard; the sums of ``size`` are as even
    as ordered units allow. ``key`` spreads and orders the rows of a unit; equal
    keys take any order. Nulls count as one value. An empty table stays empty.
    """
    own = F.xxhash64(together, F.lit(0)).bitwiseAND(F.lit((1 << UNIT_BITS) - 1))
    part = F.xxhash64(key, F.lit(1)).bitwiseAND(F.lit(UNIT_PARTS - 1))
    rows = rows.withColumns({"__unit": own, "__part": part})
    cells = saved(rows.groupBy("__unit", "__part").agg(F.sum(size).cast("long").alias("size"), F.count(F.lit(1)).alias("n")), "shard-units")
    units = cells.groupBy(F.col("__unit").alias("unit")).agg(F.sum("size").alias("size"), F.sum("n").alias("n"))
    cuts = minimax_cuts(units, shards)
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("unit") >= cut).cast("int")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = units.withColumn("shard", shard).select(
        F.col("unit").alias("__unit"), "shard", F.coalesce(F.sum("n").over(before.partitionBy("shard").orderBy("unit")), F.lit(0)).alias("__start")
    )
    inside = F.coalesce(F.sum("n").over(before.partitionBy("__unit").orderBy("__part")), F.lit(0))
    places = cells.withColumn("__inside", inside).join(starts, "__unit").select("__unit", "__part", "shard", (F.col("__start") + F.col("__inside")).alias("__first"))
    number = F.row_number().over(Window.partitionBy("__unit", "__part").orderBy(key))
    return (
        rows.withColumn("__number", number)
        .join(places, ["__unit", "__part"])
        .withColumn("slot", F.col("__first") + F.col("__number") - 1)
        .drop("__unit", "__part", "__number", "__first")
    )
