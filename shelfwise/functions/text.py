"""Text encodings of the exports: database dump fields and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DUMP_NULL = "\\N"
TAB = "\t"


def _lit(s: str) -> Column:
    return F.lit(s)


def dump_escape(value: Column) -> Column:
    """Encode one field of a tab-separated dump.

    A backslash becomes '\\\\', tab '\\t', newline '\\n', carriage return '\\r';
    null becomes '\\N'. The value must already be text.
    """
    v = F.replace(value, _lit("\\"), _lit("\\\\"))
    v = F.replace(v, _lit("\t"), _lit("\\t"))
    v = F.replace(v, _lit("\n"), _lit("\\n"))
    v = F.replace(v, _lit("\r"), _lit("\\r"))
    return F.coalesce(v, _lit(DUMP_NULL))


def dump_unescape(field: Column) -> Column:
    """Decode one dump field: '\\N' alone is null; escapes decode in one pass.

    Splitting on escaped backslashes first keeps '\\\\t' (a backslash, then
    't') apart from '\\t' (a tab).
    """
    def decode(piece: Column) -> Column:
        p = F.replace(piece, _lit("\\t"), _lit("\t"))
        p = F.replace(p, _lit("\\n"), _lit("\n"))
        return F.replace(p, _lit("\\r"), _lit("\r"))

    decoded = F.array_join(F.transform(F.split(field, r"\\\\", -1), decode), "\\")
    return F.when(field == DUMP_NULL, F.lit(None).cast("string")).otherwise(decoded)


def dump_line(columns: list[Column]) -> Column:
    """One dump line: the fields, as text and escaped, joined by tabs."""
    return F.concat_ws(TAB, *[dump_escape(c.cast("string")) for c in columns])


def csv_field(value: Column) -> Column:
    """One CSV field with standard quoting.

    Fields holding a comma, double quote, carriage return or newline, starting
    or ending with a space, or empty, are enclosed in double quotes with inner
    quotes doubled. Null is an empty, unquoted field.
    """
    needs_quotes = (
        value.rlike('[,"\r\n]') | value.startswith(" ") | value.endswith(" ") | (value == "")
    )
    quoted = F.concat(_lit('"'), F.replace(value, _lit('"'), _lit('""')), _lit('"'))
    return F.when(value.isNull(), _lit("")).when(needs_quotes, quoted).otherwise(value)


def csv_record(columns: list[Column]) -> Column:
    """A headerless CSV record of the given columns, as text."""
    return F.concat_ws(",", *[csv_field(c.cast("string")) for c in columns])
