"""Date-partitioned tables stored as headerless comma-separated text folders
(``<root>/execution_date=YYYY-MM-DD/part-*``), null written as '\\N'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import ddl, spark_type

#: Text files that one task writes at a time; rows of further partitions are sorted first.
OPEN_FILES = 64


def read_delimited_table(
    spark: SparkSession, root: str, columns: list[tuple[str, str]], partition: tuple[str, str] = ("execution_date", "date")
) -> DataFrame:
    """Read all partition folders with the declared types and the partition column.

    The read is FAILFAST: a line whose field count differs from the table's, or
    a value that does not parse as its type, fails the read instead of being
    padded, cut or nulled. Partition values come from the folder names.
    """
    schema = ddl([(n, spark_type(t)) for n, t in columns] + [partition])
    return (
        spark.read.schema(schema).option("header", False).option("nullValue", "\\N")
        .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
        .option("basePath", root).csv(root)
    )


def write_delimited_table(df: DataFrame, root: str, partition: str = "execution_date") -> None:
    """Write ``df`` (partition column last) as headerless text folders.

    A task keeps the files of up to :data:`OPEN_FILES` partitions open at once. Rows of a
    partitioned table come with few partitions a task, and so need no sorting, which would
    go to disk where a task has many rows.
    """
    key, conf = "spark.sql.maxConcurrentOutputFileWriters", df.sparkSession.conf
    before = conf.get(key)
    conf.set(key, OPEN_FILES)
    try:
        (
            df.write.mode("overwrite").partitionBy(partition).option("header", False)
            .option("nullValue", "\\N").option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(root)
        )
    finally:
        conf.set(key, before)
