"""Tab-separated table dumps, the way the source database exports a table.

Format: one line per row, fields joined by one tab, no header. Null is '\\N';
in text a backslash is written '\\\\', tab '\\t', newline '\\n' and carriage
return '\\r'. Integers are plain digits, decimals keep their scale ('713.00').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import dump_line, dump_unescape


def export_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: the columns in table order, escaped and tab-joined."""
    return df.select(dump_line([F.col(f"`{c}`") for c in df.columns]).alias("line"))


def write_dump(df: DataFrame, path: str) -> None:
    """Write ``df`` as dump text files in the folder ``path`` (replacing it)."""
    export_lines(df).write.mode("overwrite").option("lineSep", "\n").text(path)


def parse_dump_lines(lines: DataFrame, columns: list[tuple[str, str]], column: str = "value",
                     keep: list[str] | None = None) -> DataFrame:
    """Bind dump lines by position to ``columns`` (name, Spark type).

    A line with another field count raises an error rather than being padded
    or cut. Columns named in ``keep`` (such as a partition column) pass through. Fields are decoded, then cast with Spark's strict casts, so a
    malformed number fails the read instead of becoming null.
    """
    parts = F.split(F.col(column), "\t", -1)
    n = len(columns)
    checked = F.when(
        F.size(parts) == n, parts
    ).otherwise(F.raise_error(F.concat(F.lit(f"dump line without {n} fields: "), F.col(column))))
    keep = keep or []
    d = lines.select(checked.alias("_f"), *keep)
    return d.select(
        *[dump_unescape(F.col("_f")[i]).cast(t).alias(name) for i, (name, t) in enumerate(columns)], *keep
    )


def read_dump(spark: SparkSession, path: str | list[str], columns: list[tuple[str, str]]) -> DataFrame:
    """Read dump files (a folder, file or list) into typed rows by column position."""
    paths = [path] if isinstance(path, str) else path
    lines = spark.read.option("lineSep", "\n").text(paths)
    return parse_dump_lines(lines, columns)
