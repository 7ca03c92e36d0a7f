"""Bloom filters, filled by Spark and sent to every task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Sizes of a filter, in bits. The largest takes 128 MB in every Python worker.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30


def filter_bits(keys: int) -> int:
    """The power of two that gives each key 16 bits or more, as far as MOST_BITS allows."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (16 * keys - 1).bit_length()))


def positions(key: Column, bits: int) -> Column:
    """The two bits that stand for a key; ``bits`` is a power of two."""
    return F.array(*[F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(bits - 1)) for seed in (1, 2)])


def filter_words(keys: DataFrame, key: str, bits: int, least: int) -> Broadcast:
    """A filter of the keys that fill both their bits ``least`` times or more.

    The bits are counted and folded into 64-bit words by Spark, so the Spark
    driver gets bits / 64 numbers at most, at any size of input.
    """
    counts = keys.select(F.explode(positions(F.col(key), bits)).alias("bit")).groupBy("bit").count()
    words = (
        counts.filter(F.col("count") >= least)
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("set"))
        .toPandas()
    )
    filled = np.zeros(bits // 64, np.int64)
    filled[words["word"].to_numpy(np.int64)] = words["set"].to_numpy(np.int64)
    return keys.sparkSession.sparkContext.broadcast(filled)


def found(filled: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Whether each of the bits is set."""
    return (filled[bit >> 6] >> (bit & 63)) & 1 == 1


def may_hold(filled: Broadcast, key: Column, bits: int) -> Column:
    """Whether the filter has the key; now and then true for one it has not."""

    @F.arrow_udf("boolean")
    def held(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array(found(filled.value, one.to_numpy()) & found(filled.value, two.to_numpy()))

    at = positions(key, bits)
    return held(at[0], at[1])
