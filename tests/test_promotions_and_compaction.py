"""Promotions and table compaction on made-up sales."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.jobs import Environment
from shelfwise.plans.promotions import promotion_results
from shelfwise.sinks import compaction

SALES = "week_end_date string, store_num bigint, upc string, units int, visits int, hhs int, spend decimal(38,2), price decimal(38,2), base_price decimal(38,2), feature int, display int, tpr_only int, extra_1 string, extra_2 string, batch_id bigint, received_at timestamp"
FIRST = dt.date(2010, 1, 6)


def _sale(week, upc, units, promoted=0, store=1, batch=1):
    label = (FIRST + dt.timedelta(days=7 * week)).strftime("%d-%b-%y")
    return (label, store, upc, units, 1, 1, None, None, None, None, promoted, 0, None, None, batch, None)


def test_promotion_results(spark):
    rows = [
        _sale(0, "7", 10), _sale(1, "007", 20), _sale(2, "7", 50, 1), _sale(3, "7", 60, 1), _sale(3, "7", 60, 1, batch=2), _sale(5, "7", None, 1),
        _sale(0, "8", 5), _sale(2, "8", 1), _sale(3, "8", 2, 1), _sale(2, "9", 100), _sale(20, "7", 9, 1), _sale(2, "7", 40, 1, store=None),
        ("8-Jan-10", *_sale(0, "7", 1, 1)[1:]),
    ]
    products = spark.createDataFrame(
        [("7", "A"), ("07", None), ("8", "A"), ("9", "B"), (None, "A")], "upc string, category string"
    ).withColumn("dumped_at", F.lit(dt.datetime(2012, 1, 5)))
    movement = spark.createDataFrame(rows, SALES)
    found = {(r["upc"], r["first_week"]): tuple(r)[3:] for r in promotion_results(movement, products).collect()}

    def week(number):
        return FIRST + dt.timedelta(days=7 * number)

    assert found == {
        # Base weeks 0 and 1 with 10 and 20 units; the other product sold 5 and nothing.
        ("7", week(2)): (week(3), 2, 110, 2, 30.0, 3, 5.0),
        ("7", week(5)): (week(5), 1, 0, 2, 15.0, 0, 2.5),
        ("7", week(20)): (week(20), 1, 9, 0, None, 0, None),
        ("8", week(3)): (week(3), 1, 2, 2, 3.0, 60, 30.0),
    }
    assert promotion_results(movement.limit(0), products).count() == 0


@pytest.fixture
def scattered(spark):
    """A table with nine small files in one partition, one in another, and an empty partition."""
    wh = (env := Environment(spark, "compaction")).warehouse
    wh.create_table("facts", [("units", "int"), ("upc", "string")], ("day", "date"))
    for i in range(9):
        spark.createDataFrame([(i % 2, "a"), (None, None), (None, None)], "units int, upc string").withColumn("day", F.lit(FIRST)).coalesce(1).write.insertInto(f"{wh.database}.facts")
    spark.createDataFrame([(5, "b", dt.date(2010, 1, 13))], "units int, upc string, day date").coalesce(1).write.insertInto(f"{wh.database}.facts")
    wh.add_partitions("facts", [dt.date(2010, 1, 20)], "day")
    return wh, env.root


def _files(wh):
    return {r[0] for r in wh.table("facts").select("_metadata.file_path").distinct().collect()}


def test_small_files_are_merged_once(spark, scattered):
    wh, root = scattered
    rows, files = Counter(map(tuple, wh.table("facts").collect())), _files(wh)
    reader = wh.table("facts").where("day = '2010-01-06'")
    assert reader.count() == 27
    done = {r["day"]: tuple(r)[1:3] for r in compaction.merge_small_files(wh, "facts", f"{root}/one", "day").collect()}
    assert done == {FIRST: (9, 1), dt.date(2010, 1, 13): (1, 1), dt.date(2010, 1, 20): (0, 0)}
    assert Counter(map(tuple, wh.table("facts").collect())) == rows
    merged = _files(wh)
    assert len(merged) == 2 and len(merged & files) == 1
    # The files from before still hold all rows.
    assert spark.read.parquet(*files).count() == 28
    compaction.merge_small_files(wh, "facts", f"{root}/two", "day")
    assert _files(wh) == merged
    # Later appends and replacements find the partition where it is now.
    wh.append("facts", spark.createDataFrame([(1, "c", FIRST)], "units int, upc string, day date"))
    assert wh.table("facts").count() == 29
    wh.overwrite_partition("facts", spark.createDataFrame([(1, "c")], "units int, upc string"), FIRST, "day")
    assert wh.table("facts").where("day = '2010-01-06'").count() == 1


def test_files_stay_under_their_size_allowance(spark, scattered):
    wh, root = scattered
    rows = Counter(map(tuple, wh.table("facts").collect()))
    done = compaction.merge_small_files(wh, "facts", f"{root}/small", "day", file_bytes=300).collect()
    assert all(r["files_after"] <= min(r["files_before"], 1 + r["bytes_after"] // 300) for r in done)
    assert Counter(map(tuple, wh.table("facts").collect())) == rows


def test_broken_run_leaves_the_table_whole(spark, scattered, monkeypatch):
    wh, root = scattered
    rows, files, write = Counter(map(tuple, wh.table("facts").collect())), _files(wh), compaction._rewrite

    def broken(*args):
        write(*args)
        raise RuntimeError("lost")

    monkeypatch.setattr(compaction, "_rewrite", broken)
    with pytest.raises(RuntimeError):
        compaction.merge_small_files(wh, "facts", f"{root}/lost", "day")
    assert Counter(map(tuple, wh.table("facts").collect())) == rows and _files(wh) == files


def test_merging_does_not_gather_a_partition_before_it_is_dealt_to_files(scattered):
    wh, _ = scattered
    placed = compaction._placed(wh.table("facts"), "day", [(FIRST, 0, 2)], 2)
    assert "SortMergeJoin" not in placed._jdf.queryExecution().executedPlan().toString()
    assert placed.count() == 27
