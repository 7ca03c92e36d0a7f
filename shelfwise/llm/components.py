"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node named in the columns ``a`` and ``b`` of ``links``.

    Each step sends every node to its smallest neighbour and continues on the
    links between the nodes that are left. Where node numbers are hashes, each
    step leaves a fraction of them, so long chains take a logarithmic number of
    steps. A component's name is one of its nodes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = saved(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")),
        "components",
    )
    left, right = (nearest.select(F.col("node").alias(c), F.col("component").alias(f"to_{c}")) for c in "ab")
    rest = saved(
        links.join(left, "a").join(right, "b").filter("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(),
        "component-links",
    )
    if rest.isEmpty():
        return nearest
    further = connected_components(rest).select(F.col("node").alias("component"), F.col("component").alias("last"))
    return nearest.join(further, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
