"""Merging of the small files that many small appends leave in a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sinks.warehouse import Warehouse

#: A partition may hold one file, and one more for each so many bytes.
FILE_BYTES = 128 << 20


def partition_files(wh: Warehouse, table: str, column: str = "execution_date") -> DataFrame:
    """Number and total size of each partition's data files; files without rows don't count."""
    files = wh.table(table).select(column, "_metadata.file_path", "_metadata.file_size").distinct()
    held = files.groupBy(column).agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))
    return wh.partitions(table, column).join(held, column, "left").fillna(0, ["files", "bytes"])


def merge_small_files(wh: Warehouse, table: str, folder: str, column: str = "execution_date", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of every partition that has more than ``file_bytes`` allows.

    Returns ``column``, ``files_before``, ``files_after`` and ``bytes_after`` of each
    partition. Merged rows are written to ``folder``, which must be new, and only when
    all are there does each partition move to its new files. The old ones stay, so
    queries that still read them finish, and a run that breaks off leaves every
    partition whole, in its old or its new files. Appends to the table have to wait.

    One row per partition reaches the Spark driver, as the catalog is changed there.
    """
    spark = wh.spark
    before = {r[column]: r for r in partition_files(wh, table, column).collect()}
    now, turn = before, 0
    # Sizes after merging aren't known ahead; where rows shrink a lot, a second turn merges again.
    while crowded := [r for r in now.values() if r["files"] > 1 + r["bytes"] // file_bytes]:
        plan, first = [], 0
        for r in crowded:
            parts = min(r["files"] - 1, 1 + r["bytes"] // (2 * file_bytes))
            plan.append((r[column], first, parts))
            first += parts
        target = f"{folder}/{turn}"
        _rewrite(wh, table, column, plan, first, target)
        for value, _, _ in plan:
            spark.sql(f"ALTER TABLE {wh.name(table)} PARTITION (`{column}` = DATE'{value}') SET LOCATION '{target}/{column}={value}'")
        spark.catalog.refreshTable(wh.name(table))
        now, turn = {r[column]: r for r in partition_files(wh, table, column).collect()}, turn + 1
    rows = [(value, r["files"], now[value]["files"], now[value]["bytes"]) for value, r in before.items()]
    return spark.createDataFrame(rows, f"`{column}` date, files_before bigint, files_after bigint, bytes_after bigint")


def _rewrite(wh: Warehouse, table: str, column: str, plan: list[tuple], files: int, target: str) -> None:
    """Write the planned partitions (date, number of the first file, files), each file by a task of its own."""
    rows = wh.table(table).where(F.col(column).isin([value for value, _, _ in plan]))
    _placed(rows, column, plan, files).write.partitionBy(column).parquet(target)


def _placed(rows: DataFrame, column: str, plan: list[tuple], files: int) -> DataFrame:
    """``rows`` dealt to the files of the plan.

    The plan, a row per partition of the table, goes to the rows: meeting it by a
    shuffle would gather whole table partitions in one task.
    """
    planned = rows.sparkSession.createDataFrame(plan, f"`{column}` date, __first int, __parts int")
    # A hash of the row, not a random number: a task that is repeated must send rows the same way.
    number = F.col("__first") + F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.col("__parts"))
    placed = rows.join(F.broadcast(planned), column).repartitionById(files, number.cast("int"))
    return placed.select(*[F.col(f"`{c}`") for c in rows.columns])
