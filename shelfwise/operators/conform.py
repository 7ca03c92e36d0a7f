"""Bind columns to a table's declared columns by position and coerce their types,
the way a text table load does.

Rules (per declared type):

* int / bigint: an integer numeral, optionally with a fraction that is dropped
  ('1.0' is 1); other text, or a value out of range, is null.
* decimal(p,s): rounded half up to s places; non-numbers and overflow are null.
* varchar(n): cut to n characters (characters, not bytes).
* Empty text is null for every type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_TEXT = r"^\s*[+-]?[0-9]+([.][0-9]*)?\s*$"
_VARCHAR = re.compile(r"varchar\((\d+)\)")


def coerce(value: Column, declared: str, source: T.DataType | None = None) -> Column:
    """Coerce one column to a declared table type."""
    is_text = source is None or isinstance(source, T.StringType)
    m = _VARCHAR.fullmatch(declared)
    if is_text:
        value = F.when(value != "", value)
    if m:
        text = value if is_text else value.cast("string")
        return F.substring(text, 1, int(m.group(1)))
    if declared in ("int", "bigint", "smallint", "tinyint") and is_text:
        whole = F.regexp_extract(value, r"^\s*([+-]?[0-9]+)", 1)
        return F.when(value.rlike(_INT_TEXT), (whole).try_cast(declared))
    if declared == "string":
        return value.cast("string")
    return (value).try_cast(declared)


def conform(df: DataFrame, columns: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Bind ``df``'s columns by position to ``columns`` (name, declared type).

    Columns named in ``keep`` are left out of the binding and passed through
    unchanged after the table columns. A different number of columns is an
    error, not padded or cut.
    """
    keep = keep or []
    fields = [f for f in df.schema.fields if f.name not in keep]
    if len(fields) != len(columns):
        raise ValueError(f"cannot bind {len(fields)} columns to a table of {len(columns)} columns")
    return df.select(
        *[coerce(F.col(f"`{f.name}`"), t, f.dataType).alias(n) for f, (n, t) in zip(fields, columns)],
        *[F.col(f"`{k}`") for k in keep],
    )
