"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys of ``df`` that hold at least ``share`` of its non-null keys.

    Counting uses map-side partial aggregation (one row per key and task
    crosses the shuffle). At most ``1 / share`` keys can qualify, so the result
    has a size bound that does not grow with the data and may be broadcast.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    return counts.where(F.col("_rows") >= total * F.lit(share)).select(key)


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                share: float = 0.01, buckets: int = 32) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key`` with hot keys split over ``buckets`` tasks.

    Each row of ``big`` whose key is hot (see :func:`hot_keys`) gets a salt in
    [0, buckets) from a hash of the row, the rows of ``small`` with that key
    are replicated once per salt, and the join runs on (key, salt): the hot
    key is spread over ``buckets`` tasks while every other key keeps salt 0.
    ``how`` may be 'inner' or 'left' (rows of ``big`` are never duplicated).
    """
    hot = F.broadcast(hot_keys(big, key, share).withColumn("_hot", F.lit(True)))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]), F.lit(buckets)))
    b = big.join(hot, key, "left").withColumn("_salt", F.coalesce(salt, F.lit(0)).cast("int")).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    s = small.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return b.join(s, [key, "_salt"], how).drop("_salt")
