"""Warehouse tables in the session catalog, stored as Parquet.

Loads bind columns by position, as the text table loads they replace did:

* :meth:`Warehouse.overwrite_table` replaces every row of a dimension.
* :meth:`Warehouse.overwrite_partition` replaces one date partition with a
  static ``PARTITION (...)`` clause, which also creates or clears the
  partition when the batch is empty, and never touches other partitions.
* :meth:`Warehouse.append` appends by position; the last column picks the
  partition of each row.
* :meth:`Warehouse.overwrite_partitions` replaces exactly the partitions a
  batch covers (dynamic overwrite, session setting set and restored).
* :meth:`Warehouse.append_inferred` appends a frame whose types were
  inferred, creating the table from it when missing and widening its column
  types where they would change a value.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType

from shelfwise.functions.dates import as_date
from shelfwise.operators.types import common_type
from shelfwise.schemas import ddl
from shelfwise.workspace import new_name


class PartitionNotReady(RuntimeError):
    """A job asked for a partition that has not been loaded."""


class Warehouse:
    """Tables of one database whose files live under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def create_table(self, table: str, columns: list[tuple[str, str]],
                     partition: tuple[str, str] | None = None, fmt: str = "parquet") -> None:
        """CREATE TABLE IF NOT EXISTS with the declared columns (and partition)."""
        cols = columns + ([partition] if partition else [])
        part = f" PARTITIONED BY (`{partition[0]}`)" if partition else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl(cols)}) USING {fmt}{part}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    @contextmanager
    def view_of(self, df: DataFrame):
        """Name of a temporary view of ``df``, gone when the block ends."""
        view = new_name("batch")
        df.createOrReplaceTempView(view)
        try:
            yield view
        finally:
            self.spark.catalog.dropTempView(view)

    def _select_list(self, df: DataFrame) -> str:
        return ", ".join(f"`{c}`" for c in df.columns)

    def overwrite_table(self, table: str, df: DataFrame) -> None:
        """Replace all rows of an unpartitioned table (columns by position)."""
        with self.view_of(df.hint("rebalance")) as v:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} SELECT {self._select_list(df)} FROM {v}")

    def overwrite_partition(self, table: str, df: DataFrame, value: str | dt.date,
                            column: str = "execution_date") -> None:
        """Replace partition ``column = value`` with ``df`` (data columns only)."""
        d = as_date(value).isoformat()
        with self.view_of(df.hint("rebalance")) as v:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (`{column}` = DATE'{d}') "
                f"SELECT {self._select_list(df)} FROM {v}"
            )

    def _sized(self, table: str, df: DataFrame) -> DataFrame:
        """Rebalance rows by the table's partition column before writing.

        Adaptive execution then sizes the write tasks: a small partition is
        written by one task (one file), a large one is split over several
        tasks, so files stay near the advisory partition size instead of one
        file per input task and partition.
        """
        parts = [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}") if c.isPartition]
        return df.hint("rebalance", *[F.col(f"`{c}`") for c in parts if c in df.columns])

    def append(self, table: str, df: DataFrame) -> None:
        """Append by position; for a partitioned table the last column is the partition."""
        self._sized(table, df).write.insertInto(f"{self.database}.{table}", overwrite=False)

    @contextmanager
    def _dynamic_overwrite(self):
        key = "spark.sql.sources.partitionOverwriteMode"
        old = self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            yield
        finally:
            self.spark.conf.set(key, old)

    def overwrite_partitions(self, table: str, df: DataFrame, covered: list[dt.date] | None = None) -> None:
        """Replace the partitions present in ``df`` (last column is the partition).

        Dates of ``covered`` without rows are emptied once the write has succeeded.
        """
        column = df.columns[-1]
        written = Observation()
        df = df.observe(written, F.collect_set(column).alias("dates"))
        with self._dynamic_overwrite():
            self._sized(table, df).write.insertInto(f"{self.database}.{table}", overwrite=True)
        if covered:
            without = sorted(set(covered) - set(written.get["dates"]))
            self.drop_partitions(table, without, column)
            self.add_partitions(table, without, column)

    def add_partitions(self, table: str, values: list[dt.date], column: str = "execution_date") -> None:
        """Register (possibly empty) partitions that do not exist yet."""
        if not values:
            return
        specs = " ".join(f"PARTITION (`{column}` = DATE'{as_date(v).isoformat()}')" for v in values)
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {specs}")

    def drop_partitions(self, table: str, values: list[dt.date], column: str = "execution_date") -> None:
        """Remove partitions and their rows (missing ones are ignored)."""
        if not values:
            return
        specs = ", ".join(f"PARTITION (`{column}` = DATE'{as_date(v).isoformat()}')" for v in values)
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {specs}")

    def partitions(self, table: str, column: str = "execution_date") -> DataFrame:
        """The partitions the catalog knows (an empty one counts), as dates."""
        shown = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}")
        value = F.regexp_extract(F.col("partition"), f"{column}=([^/]*)", 1)
        return shown.select(F.to_date(value).alias(column))

    def partition_counts(self, table: str, column: str = "execution_date") -> DataFrame:
        """Each existing partition with its row count (0 for an empty one)."""
        counts = self.table(table).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        return self.partitions(table, column).join(counts, column, "left").select(
            column, F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count")
        )

    def require_partitions(self, table: str, values: list[str | dt.date], column: str = "execution_date") -> None:
        """Raise :class:`PartitionNotReady` unless every wanted partition exists."""
        wanted = {as_date(v) for v in values}
        present = {r[0] for r in self.partitions(table, column).collect()}
        missing = sorted(wanted - present)
        if missing:
            raise PartitionNotReady(f"{self.database}.{table} lacks partitions {missing}")

    def append_inferred(self, table: str, df: DataFrame, add_columns: bool = False) -> None:
        """Append ``df`` by column name; create the table from it when missing.

        Where a column's type does not hold the new values unchanged, the table is
        widened first. A column the table lacks is an error, or with ``add_columns`` is
        added, null in earlier rows.
        """
        # A column without any value has no type yet; text holds whatever may come.
        plain = df.select(*[F.col(f"`{f.name}`").cast("string" if isinstance(f.dataType, NullType) else f.dataType).alias(f.name) for f in df.schema])
        if not self.exists(table):
            plain.write.format("parquet").saveAsTable(f"{self.database}.{table}")
            return
        target = self.table(table).schema
        extra = [f for f in plain.schema if f.name not in target.fieldNames()]
        if extra and not add_columns:
            raise ValueError(f"columns not in {table}: {[f.name for f in extra]}")
        new = {f.name: f.dataType for f in df.schema}
        self._widen(table, {f.name: common_type(f.dataType, new.get(f.name, f.dataType)) for f in target})
        if extra:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({ddl([(f.name, f.dataType.simpleString()) for f in extra])})")
        aligned = [
            (F.col(f"`{f.name}`") if f.name in new else F.lit(None)).cast(f.dataType).alias(f.name) for f in self.table(table).schema
        ]
        df.select(*aligned).write.insertInto(f"{self.database}.{table}")

    def _widen(self, table: str, types: dict[str, DataType]) -> None:
        """Give the table's columns these types, which hold all its values.

        Its rows are written anew under another name, which then takes the table's
        place; the earlier version stays as ``<table>_before_<id>``, so that nothing is lost
        if this breaks off.
        """
        rows = self.table(table)
        if all(types[f.name] == f.dataType for f in rows.schema):
            return
        wide, earlier = new_name(f"{table}_wide"), new_name(f"{table}_before")
        parts = [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}") if c.isPartition]
        cast = rows.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in types.items()])
        cast.write.format("parquet").partitionBy(*parts).saveAsTable(f"{self.database}.{wide}")
        self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(earlier)}")
        self.spark.sql(f"ALTER TABLE {self.name(wide)} RENAME TO {self.name(table)}")
