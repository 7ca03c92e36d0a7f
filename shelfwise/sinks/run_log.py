"""Appends that leave every row exactly once, however often and wherever a run breaks off.

Each run owns a partition of the table, and a log names the runs that finished.
A run first replaces whatever an earlier try left in its partition, then is written
to the log. Readers see only finished runs, so a half-written one never shows, and a
finished run is not done again. Two tries of one run must not work at the same time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import ddl
from shelfwise.sinks.warehouse import Warehouse


class RunLog:
    """A table that grows by whole runs, partitioned by run and by ``partition``, with its log of finished runs."""

    def __init__(self, wh: Warehouse, table: str, columns: list[tuple[str, str]], partition: tuple[str, str]):
        self.wh, self.table, self.log = wh, table, f"{table}_runs"
        self.columns = [name for name, _ in [*columns, partition]]
        self.partition = partition[0]
        wh.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {wh.name(table)} ({ddl([*columns, ('run', 'string'), partition])}) "
            f"USING parquet PARTITIONED BY (run, `{self.partition}`)"
        )
        wh.create_table(self.log, [("run", "string"), ("finished_at", "timestamp")])

    def is_finished(self, run: str) -> bool:
        return not self.wh.table(self.log).where(F.col("run") == run).isEmpty()

    def write(self, run: str, rows: DataFrame) -> None:
        """Replace all rows of ``run``, also in partitions that the new rows do not touch."""
        values = ", ".join(f"`{c}`" for c in self.columns)
        name = run.replace("\\", "\\\\").replace("'", "\\'")
        with self.wh.view_of(rows.select(*self.columns).hint("rebalance", self.partition)) as view:
            self.wh.spark.sql(f"INSERT OVERWRITE TABLE {self.wh.name(self.table)} PARTITION (run = '{name}', `{self.partition}`) SELECT {values} FROM {view}")

    def record(self, run: str) -> None:
        """Note that ``run`` has written all its rows; from now on they are seen."""
        self.wh.append(self.log, self.wh.spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished_at")))

    def append_once(self, run: str, make_rows: Callable[[], DataFrame]) -> bool:
        """Append the rows of ``run`` unless it has finished before; returns whether it was done now."""
        if self.is_finished(run):
            return False
        self.write(run, make_rows())
        self.record(run)
        return True

    def rows(self) -> DataFrame:
        """The rows of all finished runs."""
        finished = self.wh.table(self.log).select("run").distinct()
        return self.wh.table(self.table).join(finished, "run", "left_semi").select(*self.columns)
