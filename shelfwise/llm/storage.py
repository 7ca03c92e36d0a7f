"""Intermediate tables, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.workspace import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Cuts the lineage: later steps, and tasks repeated after a lost executor,
    start from the files.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
