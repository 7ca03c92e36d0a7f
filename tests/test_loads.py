"""Load semantics: reruns, empty batches, untouched partitions, the quality gate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans import loads
from shelfwise.sinks.warehouse import PartitionNotReady
from shelfwise.sources.tables import read_table


def _counts(wh):
    return {r.execution_date: r.row_count for r in wh.partition_counts(loads.FACT).collect()}


def test_weekly_load_rerun_and_empty_batch(spark, sf0001):
    env = jobs.Environment(spark, "test_weekly")
    m = read_table(spark, sf0001, "movement")
    loads.weekly_movement_load(spark, m, env.warehouse, env.zones, "2010-06-10")
    loads.weekly_movement_load(spark, m, env.warehouse, env.zones, "2010-06-17")
    first = _counts(env.warehouse)
    loads.weekly_movement_load(spark, m, env.warehouse, env.zones, "2010-06-10")
    assert _counts(env.warehouse) == first, "a rerun must not double the week"
    loads.weekly_movement_load(spark, m.limit(0), env.warehouse, env.zones, "2010-06-10")
    after = _counts(env.warehouse)
    assert after[dt.date(2010, 6, 9)] == 0
    assert after[dt.date(2010, 6, 16)] == first[dt.date(2010, 6, 16)]
    assert first[dt.date(2010, 6, 9)] == m.where(F.col("week_end_date") == "09-Jun-10").count()


def test_backfill_equals_weekly_loads(spark, sf0001):
    m = read_table(spark, sf0001, "movement")
    weekly = jobs.Environment(spark, "test_weekly_many")
    for run in ("2010-06-03", "2010-06-10", "2010-06-17"):
        loads.weekly_movement_load(spark, m, weekly.warehouse, weekly.zones, run)
    back = jobs.Environment(spark, "test_backfill")
    loads.movement_backfill(spark, m, back.warehouse, "2010-06-02", "2010-06-16")
    a = sorted(map(tuple, weekly.warehouse.table(loads.FACT).collect()), key=str)
    b = sorted(map(tuple, back.warehouse.table(loads.FACT).collect()), key=str)
    assert a == b
    loads.movement_backfill(spark, m, back.warehouse, "2010-06-02", "2010-06-16")
    assert sorted(map(tuple, back.warehouse.table(loads.FACT).collect()), key=str) == b


def test_join_refuses_missing_partition(spark, sf0001):
    env = jobs.Environment(spark, "test_refuse")
    loads.weekly_movement_load(spark, read_table(spark, sf0001, "movement"), env.warehouse, env.zones, "2010-06-10")
    with pytest.raises(PartitionNotReady):
        loads.product_transactions_append(env.warehouse, "2010-06-17")


def test_append_doubles_and_replace_does_not(spark, sf0001):
    env = jobs.Environment(spark, "test_append")
    m = read_table(spark, sf0001, "movement")
    loads.weekly_movement_load(spark, m, env.warehouse, env.zones, "2010-06-10")
    loads.refresh_product_dimension_runs(spark, read_table(spark, sf0001, "products"), env.warehouse, env.zones)
    once = loads.product_transactions_append(env.warehouse, "2010-06-10").count()
    assert loads.product_transactions_append(env.warehouse, "2010-06-10").count() == 2 * once
    assert loads.product_transactions_append(env.warehouse, "2010-06-10", replace=True).count() == once


def test_size_bounds_are_inclusive(spark):
    from shelfwise.plans.products import expect_size_between

    # Made-up dump: exactly 2 litres passes, 2.001 litres fails, unknown units are ignored.
    rows = [("2 LT",), ("2001 ML",), ("0 CT",), ("3 LB",), (None,)]
    df = spark.createDataFrame([(dt.datetime(2012, 1, 5), s) for (s,) in rows], "dumped_at timestamp, product_size string")
    r = expect_size_between(df).first()
    assert (r.element_count, r.missing_count, r.unexpected_count, r.success) == (5, 2, 1, False)
