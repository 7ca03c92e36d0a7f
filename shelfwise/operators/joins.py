"""Joining sales facts to the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.codes import normalize_upc
from shelfwise.operators.skew import salted_join


def join_product_lookup(facts: DataFrame, products: DataFrame, key: str = "upc",
                        hot_share: float = 0.01, buckets: int = 32, force_salting: bool = False) -> DataFrame:
    """Inner equi-join of facts to products on the normalised product code.

    Facts with a null code or no matching product are dropped; a code that
    occurs k times among the products yields k rows. Both sides lose the
    leading zeros of all-digit codes, so '0123' matches '123'. The output keeps
    the normalised code as ``key`` plus every other column of both sides.

    This is one plain join: Spark broadcasts a small product side, and adaptive
    execution splits a hot product of a shuffle join. With ``force_salting``,
    for sessions without adaptive execution, products holding at least
    ``hot_share`` of the sales rows are spread over ``buckets`` tasks
    (:func:`shelfwise.operators.skew.salted_join`).
    """
    f = facts.withColumn(key, normalize_upc(F.col(key)))
    p = products.withColumn(key, normalize_upc(F.col(key)))
    p_cols = [c for c in products.columns if c != key]
    f_cols = [c for c in facts.columns if c != key]
    clash = set(p_cols) & set(f_cols)
    p = p.select(key, *[F.col(f"`{c}`").alias(f"_p_{c}" if c in clash else c) for c in p_cols])
    j = salted_join(f, p, key, "inner", hot_share, buckets) if force_salting else f.join(p, key)
    return j.select(
        key, *[F.col(f"`{c}`") for c in f_cols],
        *[F.col(f"`_p_{c}`" if c in clash else f"`{c}`").alias(c) for c in p_cols],
    )
