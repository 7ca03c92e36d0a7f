"""Landing (raw) and cleaned zones.

A dataset lives at ``<root>/<zone>/<dataset>[-<yyyy-mm-dd>]``; publishing under
a name replaces whatever had that name and leaves other datasets alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.dates import as_date
from shelfwise.sources.dumps import write_dump

LANDING = "landing"
CLEANED = "cleaned"


class Zones:
    """Raw and cleaned copies of every batch under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, zone: str, dataset: str, date: str | dt.date | None = None) -> str:
        name = dataset if date is None else f"{dataset}-{as_date(date).isoformat()}"
        return f"{self.root}/{zone}/{name}"

    def publish(self, df: DataFrame, zone: str, dataset: str, date: str | dt.date | None = None,
                fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the dataset, replacing it; returns its path."""
        p = self.path(zone, dataset, date)
        w = df.write.mode("overwrite").format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(p)
        return p

    def publish_dump(self, df: DataFrame, zone: str, dataset: str, date: str | dt.date | None = None) -> str:
        """Write ``df`` as tab-separated dump text, the way the source exports it."""
        p = self.path(zone, dataset, date)
        write_dump(df, p)
        return p

    def publish_csv_records(self, records: DataFrame, zone: str, dataset: str,
                            date: str | dt.date | None = None) -> str:
        """Write prepared CSV records (one ``record`` column) as headerless text files."""
        p = self.path(zone, dataset, date)
        records.write.mode("overwrite").option("lineSep", "\n").text(p)
        return p

    def read(self, zone: str, dataset: str, date: str | dt.date | None = None, fmt: str = "parquet") -> DataFrame:
        return self.spark.read.format(fmt).load(self.path(zone, dataset, date))
