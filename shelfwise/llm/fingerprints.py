"""Document fingerprints by one-permutation MinHash with packed low bits.

Every five-word shingle is hashed once; the top bits of the hash choose one of
BINS bins, and each bin keeps its smallest hash. An empty bin takes over a
non-empty one, found by probing bins in an order of its own, so that equal bins
agree as often as the shingle sets overlap. The low eight bits of each bin are
stored. Likeness is the part of equal bins, corrected for chance agreement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
PROBES = 8
#: Rows of a range of ids within which neighbouring documents meet.
RANGE_ROWS = 4096


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in column ``name``: two hex digits for each bin.

    A text with fewer than five words has its whole sequence as the one shingle;
    a null text or one without words has an empty fingerprint.
    """
    each = ", ".join(f"get(__h, i + {k})" for k in range(WORDS))

    def bin_of(x: str) -> str:
        """Number of a hash's bin, rising with the hash."""
        return f"(cast(shiftright({x}, {64 - BIN_BITS}) as int) + {BINS // 2})"

    probes = ", ".join(f"get(__b, cast(xxhash64(j, {k}) & {BINS - 1} as int))" for k in range(1, PROBES + 1))
    empty = "array_repeat(cast(null as bigint), %s)"
    after = f"coalesce({bin_of('get(__m, i + 1)')}, {BINS}) - {bin_of('x')} - 1"
    steps = {
        "__h": r"transform(filter(split(%s, '[\\x20\\x09-\\x0D]+'), w -> w <> ''), w -> xxhash64(w))" % f"coalesce(`{text}`, '')",
        "__s": f"sort_array(if(size(__h) >= {WORDS}, transform(sequence(0, greatest(0, size(__h) - {WORDS})), i -> xxhash64({each})),"
        " if(size(__h) > 0, array(xxhash64(__h)), array_repeat(0L, 0))))",
        "__m": f"filter(__s, (x, i) -> i = 0 or {bin_of('x')} <> {bin_of('get(__s, i - 1)')})",
        "__b": f"concat({empty % bin_of('get(__m, 0)')}, flatten(transform(__m, (x, i) -> concat(array(x), {empty % after}))))",
        name: f"""if(size(__m) = 0, '', array_join(transform(__b, (v, j) -> lpad(hex(coalesce(v, {probes},
            array_min(transform(__m, x -> named_struct('order', xxhash64(j, {bin_of('x')}), 'value', x))).value) & 255), 2, '0')), ''))""",
    }
    for column, expression in steps.items():
        docs = docs.withColumn(column, F.expr(expression))
    return docs.drop(*[c for c in steps if c != name])


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprints.

    Two empty fingerprints are alike; an empty and another one are not.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    one, two = a.cast("binary"), b.cast("binary")
    places = F.sequence(F.lit(1), F.lit(2 * BINS), F.lit(2))
    same = F.size(F.filter(places, lambda i: F.substring(one, i, F.lit(2)) == F.substring(two, i, F.lit(2)))) / BINS
    chance = 1 / 256
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row with the next smaller ``key``; the last row gets the first's.

    Rows meet within ranges of ids, and the first row of each range also visits
    the range above it. A null key is the smallest; equal keys take any order.
    """
    low, high, rows = docs.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    ranges = max(1, rows // RANGE_ROWS)
    span = F.lit(0)
    if low is not None and high > low and ranges > 1:
        span = F.coalesce(F.floor((F.col(key) - low) / ((high - low + 1) / ranges)), F.lit(0)).cast("int")
    docs = docs.withColumn("__range", span)
    tops = docs.groupBy("__range").agg(F.max(key).alias("__top"))
    order = Window.orderBy(F.desc("__range"))
    first = F.first_value("__top").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    is_last = F.lead("__range").over(order).isNull()
    visits = tops.select(F.col("__range").alias("__to"), F.when(is_last, first).otherwise(F.lead("__top").over(order)).alias("__top"))
    guests = docs.join(visits, F.col(key).eqNullSafe(F.col("__top"))).withColumn("__range", F.col("__to")).drop("__to", "__top")
    every = docs.withColumn("__guest", F.lit(False)).unionByName(guests.withColumn("__guest", F.lit(True)))
    near = Window.partitionBy("__range").orderBy("__guest", F.desc(key))
    every = every.withColumns({f"next_{c}": F.lead(c).over(near) for c in columns})
    return every.filter("not __guest").drop("__guest", "__range")
