"""Exact de-duplication of texts: two passes over a Bloom filter.

The first pass finds which bits of a filter, sized by the number of rows, two
or more texts fill. In the second pass only rows whose bits are all such bits
are shuffled to meet their copies; all others are known to be single and pass
straight through.

Texts are equal when identical after lower-casing A-Z; a null text counts as
empty. Of equal texts the row with the largest id stays (null is smallest).
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.filters import filter_bits, filter_words, found, positions
from shelfwise.llm.storage import saved

_DIGEST, _REPEATED = "__digest", "__repeated"


def text_digest(text: Column | str) -> Column:
    """SHA-256, in lower-case hex, of each text with A-Z lower-cased."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase).cast("binary"), 256)


def _marked(rows: DataFrame, digest: str, bits: int | None) -> DataFrame:
    """``rows`` with a flag that is false only where no other row has the digest."""
    bits = bits or filter_bits(rows.count())
    filled = filter_words(rows.select(digest), digest, bits, least=2)

    @F.arrow_udf("boolean")
    def repeated(one: pa.Array, two: pa.Array) -> pa.Array:
        words = filled.value
        return pa.array(found(words, one.to_numpy()) & found(words, two.to_numpy()))

    at = positions(F.col(digest), bits)
    return rows.withColumn(_REPEATED, repeated(at[0], at[1]))


def find_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", bits: int | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Where equal texts also share the largest id, all of those rows are marked as
    kept; drop_copies returns one of them.
    """
    rows = saved(docs.select(F.col(key), text_digest(text).alias("text_sha256")), "text-digests")
    rows = _marked(rows, "text_sha256", bits)
    single = rows.filter(f"not {_REPEATED}").select(
        key, F.col(key).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    some = rows.filter(_REPEATED).drop(_REPEATED)
    groups = some.groupBy("text_sha256").agg(F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = some.join(groups, "text_sha256").select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return single.unionByName(grouped)


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", bits: int | None = None) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns as they were."""
    rows = _marked(docs.withColumn(_DIGEST, text_digest(text)), _DIGEST, bits)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    single = rows.filter(f"not {_REPEATED}").select(whole.alias("row"))
    grouped = rows.filter(_REPEATED).groupBy(_DIGEST).agg(F.max_by(whole, F.struct(F.col(f"`{key}`"))).alias("row"))
    return single.unionByName(grouped.select("row")).select("row.*")
