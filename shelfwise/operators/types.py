"""Column types that hold all values of a text column, or of two columns, unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DIGITS = {T.ByteType(): 3, T.ShortType(): 5, T.IntegerType(): 10, T.LongType(): 19}
MAX_DIGITS = 38

# Text that a typed value gives back: no leading zeros, plus signs or outer spaces.
DECIMAL = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?$"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _decimal(digits: int, scale: int) -> T.DataType:
    """A decimal with so many digits before and after the point, or text if there are too many."""
    return T.DecimalType(digits + scale, scale) if digits + scale <= MAX_DIGITS else T.StringType()


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type into which values of both go unchanged; text if there is no other."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if a in _DIGITS and b in _DIGITS:
        return max(a, b, key=_DIGITS.__getitem__)
    kinds = {type(a), type(b)}
    if kinds <= {T.FloatType, T.DoubleType} | {type(t) for t in _DIGITS if _DIGITS[t] <= 10}:
        return T.DoubleType()
    if kinds <= {T.DecimalType} | {type(t) for t in _DIGITS}:
        sizes = [(t.precision - t.scale, t.scale) if isinstance(t, T.DecimalType) else (_DIGITS[t], 0) for t in (a, b)]
        return _decimal(max(d for d, _ in sizes), max(s for _, s in sizes))
    return T.TimestampType() if kinds == {T.DateType, T.TimestampType} else T.StringType()


def detect_types(rows: DataFrame) -> dict[str, T.DataType]:
    """The type of each text column of ``rows``, found in one pass over all values.

    A column is int, bigint, decimal or date only if every value reads back as the
    same text (a decimal may gain zeros at its end); '007' and ' 7' stay text. A column
    without values has the null type.
    """
    n = range(len(rows.columns))
    # Each step reads only what the one before it left open; most values are settled by a cast, without a pattern.
    values = rows.select(*[F.col(f"`{name}`").alias(f"value{i}") for i, name in enumerate(rows.columns)])
    values = values.select("*", *[F.col(f"value{i}").try_cast("bigint").alias(f"long{i}") for i in n])
    values = values.withColumns({f"long{i}": F.when(F.col(f"long{i}").cast("string") == F.col(f"value{i}"), F.col(f"long{i}")) for i in n})
    values = values.withColumns({f"rest{i}": F.when(F.col(f"long{i}").isNull(), F.col(f"value{i}")) for i in n})
    values = values.withColumns({f"number{i}": F.when(F.col(f"rest{i}").rlike(DECIMAL), F.ltrim(F.col(f"rest{i}"), F.lit("-"))) for i in n})
    checks = []
    for i in n:
        rest, number = F.col(f"rest{i}"), F.col(f"number{i}")
        point = F.instr(number, ".")
        date = (F.length(rest) == 10) & rest.rlike(DATE) & rest.try_cast("date").isNotNull()
        checks += [
            F.count(f"value{i}").alias(f"n{i}"), F.count(f"long{i}").alias(f"longs{i}"), F.count(number).alias(f"others{i}"),
            F.min(f"long{i}").alias(f"least{i}"), F.max(f"long{i}").alias(f"most{i}"), F.count_if(date).alias(f"dates{i}"),
            F.max(F.when(point > 0, point - 1).otherwise(F.length(number))).alias(f"digits{i}"),
            F.max(F.when(point > 0, F.length(number) - point).otherwise(0)).alias(f"scale{i}"),
        ]
    found = values.agg(*checks).first() if checks else None
    types: dict[str, T.DataType] = {}
    for i, name in enumerate(rows.columns):
        count, longs = found[f"n{i}"], [x for x in (found[f"least{i}"], found[f"most{i}"]) if x is not None]
        if not count:
            types[name] = T.NullType()
        elif found[f"longs{i}"] == count:
            types[name] = T.IntegerType() if all(-(2**31) <= x < 2**31 for x in longs) else T.LongType()
        elif found[f"longs{i}"] + found[f"others{i}"] == count:
            types[name] = _decimal(max(found[f"digits{i}"], *(len(str(abs(x))) for x in longs), 0), found[f"scale{i}"])
        else:
            types[name] = T.DateType() if found[f"dates{i}"] == count else T.StringType()
    return types


def with_detected_types(rows: DataFrame) -> DataFrame:
    """``rows`` of text with each column in its detected type."""
    return rows.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in detect_types(rows).items()])
