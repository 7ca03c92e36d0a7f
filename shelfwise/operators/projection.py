"""Projections, filters and previews."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, report_date_text, week_label
from shelfwise.schemas import EXPORT_COLUMNS


def select_columns(df: DataFrame, names: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Keep ``names`` in that order; a missing column is an error, never filled."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns missing from input: {missing}")
    return df.select(*[F.col(f"`{n}`") for n in names])


def week_end_for_run(run_date: str | dt.date) -> dt.date:
    """The sales week a run loads: the day before its run date."""
    return as_date(run_date) - dt.timedelta(days=1)


def filter_week(df: DataFrame, run_date: str | dt.date, column: str = "week_end_date") -> DataFrame:
    """Rows of the run's week, matched as text against the formatted week end.

    The label is computed once on the driver, so the comparison is an equality
    with a literal that reaches the Parquet scan as a pushed filter. Padding and
    case matter: '7-Jan-09' or '07-JAN-09' do not match '07-Jan-09'.
    """
    return df.where(F.col(column) == F.lit(week_label(week_end_for_run(run_date))))


def filter_report_date(docs: DataFrame, run_date: str | dt.date, text_column: str = "UpdateDate") -> DataFrame:
    """Documents whose own update time falls on the run date; unreadable ones drop out."""
    return docs.where(report_date_text(F.col(text_column)) == F.lit(as_date(run_date).isoformat()))


def filter_partition(table: DataFrame, execution_date: str | dt.date, column: str = "execution_date") -> DataFrame:
    """One date partition of a partitioned table (pruned at planning time)."""
    return table.where(F.col(column) == F.lit(as_date(execution_date)))


def preview_rows(df: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (binary text order, nulls first).

    Spark plans this as a per-partition top-n and a final merge, so no task
    holds more than ``n`` rows per partition.
    """
    order = order or df.columns
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order]).limit(n)


def map_column(
    df: DataFrame,
    name: str,
    fn: Callable[[Column], Column] | Callable[[pd.Series], pd.Series],
    return_type: str | None = None,
) -> DataFrame:
    """Replace column ``name`` by ``fn`` of it, keeping its position.

    ``fn`` is either a Column function (stays in the JVM) or, when
    ``return_type`` is given, a pandas Series function run as a vectorised
    pandas UDF over Arrow batches.
    """
    if name not in df.columns:
        raise ValueError(f"no column {name!r}")
    mapper = F.pandas_udf(fn, return_type) if return_type is not None else fn
    return df.select(
        *[(mapper(F.col(f"`{c}`")) if c == name else F.col(f"`{c}`")).alias(c) for c in df.columns]
    )
