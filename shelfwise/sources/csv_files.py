"""Comma-separated exports.

Quoting follows RFC 4180: fields may be enclosed in double quotes and inner
quotes are doubled; a quoted field may hold commas and newlines. An empty
unquoted field is null; a quoted empty field is the empty string.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stand-in for a quoted empty field while reading; Spark's CSV reader would
# otherwise merge it with null. No text field of a real export holds it.
_EMPTY_MARK = "\u0000<empty>\u0000"


def _keep_empty_strings(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns]
    )


def _files_by_header(spark: SparkSession, path: str | list[str], titled: bool = False) -> dict[str, list[str]]:
    """Each header line that occurs in the files, with the files that have it.

    The header is a file's first line, or its second below a title line.
    One row per file reaches the Spark driver.
    """
    lines = spark.read.schema("line string").option("header", titled).option("sep", "\u0001").option("quote", "").csv(path)
    placed = lines.select(
        "line", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    found: dict[str, list[str]] = {}
    for row in placed.where("block = 0").groupBy("file").agg(F.min_by("line", "place").alias("line")).orderBy("file").collect():
        found.setdefault(row.line, []).append(unquote(row.file))
    if not found:
        raise ValueError(f"no header line in {path}")
    return found


def _union(parts: list[DataFrame]) -> DataFrame:
    """All rows, bound by name; a column that a part lacks is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_csv_header(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """Read CSV files whose first line is a header; all values as text.

    Columns bind by header name, whatever their order in each file.
    ``multi_line`` honours newlines inside quoted fields (each file is then read
    by one task; turn it off for exports without embedded newlines to split
    large files).
    """
    reader = (
        spark.read.option("header", True).option("multiLine", multi_line)
        .option("quote", '"').option("escape", '"').option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
    )
    return _keep_empty_strings(_union([reader.csv(files) for files in _files_by_header(spark, path).values()]))


def _read_titled(spark: SparkSession, files: list[str], header: str) -> DataFrame:
    """Rows of files that share one header line below their title."""
    names = [c.strip() for c in next(csv.reader([header]))]
    schema = ", ".join(f"`{n or f'_unnamed_{i}'}` string" for i, n in enumerate(names))
    df = (
        spark.read.schema(schema).option("header", True).option("enforceSchema", True)
        .option("quote", '"').option("escape", '"').option("mode", "FAILFAST").csv(files)
    )
    named = [n for n in names if n]
    is_header = reduce(lambda a, b: a & b, [F.col(f"`{n}`") == F.lit(n) for n in named])
    return df.where(~F.coalesce(is_header, F.lit(False))).select(*[F.col(f"`{n}`") for n in named])


def read_csv_skip_title(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read CSV exports whose line 1 is a title and line 2 the header.

    Columns bind by header name, whatever their order in each file; unnamed
    ones are dropped. Spark drops each file's first line (the title), and the
    header line that remains is removed by comparing every column with its
    name. Values stay text (codes keep their leading zeros).
    """
    if not files:
        raise ValueError("no files to read")
    return _union([_read_titled(spark, own, header) for header, own in _files_by_header(spark, files, titled=True).items()])


def read_csv(spark: SparkSession, path: str | list[str], header: bool = True, infer_schema: bool = False,
             schema: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read CSV files with or without a header line.

    Without a header, columns are named ``_c0``, ``_c1``, ... by position.
    ``infer_schema`` samples the data for column types (one extra pass); pass
    ``schema`` instead for large inputs. Quoted fields follow RFC 4180.
    """
    reader = (
        spark.read.option("header", header).option("quote", '"').option("escape", '"')
        .option("multiLine", multi_line).option("emptyValue", _EMPTY_MARK)
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.select(
        *[
            (F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")) if c in text_cols
             else F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )
