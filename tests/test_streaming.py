"""Streams on small deliveries built here: de-duplication rules, restarts, quarantine."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from shelfwise.functions.dates import exact_week
from shelfwise.plans.loads import label_weeks, week_range
from shelfwise.streaming.movement import (
    LABEL_WEEKS, _emitted, stream_fact_load, stream_first_deliveries, stream_weekly_totals,
)

SCHEMA = (
    "week_end_date string, store_num bigint, upc string, units int, visits int, hhs int, "
    "spend decimal(38,2), price decimal(38,2), base_price decimal(38,2), feature int, display int, "
    "tpr_only int, extra_1 string, extra_2 string, batch_id bigint, received_at timestamp"
)


def _row(label, upc, units, batch, when):
    # Made-up delivered sales row.
    return (label, 101, upc, units, 1, 1, Decimal("2.00"), Decimal("2.00"), Decimal("2.50"), 0, 0, 0,
            None, None, batch, when)


def _land(spark, folder, name, rows, day):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    stamp = dt.datetime(2012, 1, 1).timestamp() + day * 86400
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def test_dedup_rules_and_restart(spark, tmp_path):
    t0 = dt.datetime(2010, 6, 10, 8, 0)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [
        _row("09-Jun-10", "0071", 5, 7, t0),                       # first delivery of sale A
        _row("09-Jun-10", "0071", 5, 3, t0),                       # same moment, smaller batch: this one wins
        _row("09-Jun-10", None, None, 4, t0),                      # sale B with null fields
        _row("09-Jun-10", None, None, 5, t0 + dt.timedelta(days=1)),  # B again within 21 days: dropped
    ]
    second = [
        _row("09-Jun-10", "0071", 5, 9, t0 + dt.timedelta(days=20)),  # A within 21 days: dropped
        _row("09-Jun-10", "0071", 5, 11, t0 + dt.timedelta(days=43)),  # A 43 days after last emit: emitted
        _row("16-Jun-10", "0071", 5, 11, t0 + dt.timedelta(days=43)),  # another sale
    ]
    _land(spark, landing, "d1", first, 0)
    stream_first_deliveries(spark, f"{landing}/*", SCHEMA, out, ckpt)
    _land(spark, landing, "d2", second, 1)
    got = stream_first_deliveries(spark, f"{landing}/*", SCHEMA, out, ckpt)
    kept = sorted(((r.week_end_date, r.upc, r.batch_id) for r in got.collect()), key=repr)
    assert kept == sorted([
        ("09-Jun-10", "0071", 3), ("09-Jun-10", None, 4), ("09-Jun-10", "0071", 11), ("16-Jun-10", "0071", 11),
    ], key=repr)


def test_fact_stream_quarantines_and_restarts(spark, tmp_path):
    t0 = dt.datetime(2010, 6, 10, 8, 0)
    landing = str(tmp_path / "in")
    rows1 = [_row("09-Jun-10", "0071", 1, 1, t0), _row("9-Jun-10", "0071", 1, 1, t0), _row(None, "1", 1, 1, t0)]
    rows2 = [_row("02-Jun-10", "0071", 1, 2, t0 + dt.timedelta(days=9)), _row("10-Jun-10", "5", 1, 2, t0)]
    args = (SCHEMA, str(tmp_path / "fact"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt"))
    _land(spark, landing, "d1", rows1, 0)
    stream_fact_load(spark, f"{landing}/*", *args)
    _land(spark, landing, "d2", rows2, 1)
    facts = stream_fact_load(spark, f"{landing}/*", *args)
    assert sorted((r.execution_date, r.upc) for r in facts.collect()) == [
        (dt.date(2010, 6, 2), "71"), (dt.date(2010, 6, 9), "71"),
    ]
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    # '9-Jun-10' is unpadded, null has no label, 10-Jun-10 is a Thursday.
    assert sorted(str(r.week_end_date) for r in quarantined.collect()) == ["10-Jun-10", "9-Jun-10", "None"]


def test_quarantine_report_counts_what_the_stream_quarantined(spark, tmp_path):
    from shelfwise.functions.dates import quarantine_reason
    from shelfwise.plans.sales import late_row_quarantine_report

    t0 = dt.datetime(2010, 6, 10, 8, 0)
    landing = str(tmp_path / "in")
    rows1 = [_row("09-Jun-10", "0071", 1, 1, t0), _row("9-Jun-10", "0071", 1, 1, t0), _row(None, "1", 1, 1, t0),
             _row("09-JUN-10", "2", 1, 1, t0)]
    rows2 = [_row("10-Jun-10", "5", 1, 2, t0), _row("31-Feb-10", "6", 1, 2, t0), _row("09-Jun-10", "7", 1, 2, t0)]
    _land(spark, landing, "d1", rows1, 0)
    _land(spark, landing, "d2", rows2, 1)
    stream_fact_load(spark, f"{landing}/*", SCHEMA, str(tmp_path / "fact"), str(tmp_path / "quarantine"),
                     str(tmp_path / "ckpt"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    from_stream = sorted(
        (r.batch_id, r.reason, r["count"])
        for r in quarantined.groupBy("batch_id", quarantine_reason(quarantined.week_end_date).alias("reason"))
        .count().collect()
    )
    delivered = spark.createDataFrame(rows1 + rows2, SCHEMA)
    report = late_row_quarantine_report(delivered)
    assert sorted((r.batch_id, r.reason, r.rows) for r in report.collect()) == from_stream == [
        (1, "case", 1), (1, "no_label", 1), (1, "unpadded", 1), (2, "not_wednesday", 1), (2, "unreadable", 1),
    ]
    assert {(r.batch_id, r.batch_rows) for r in report.collect()} == {(1, 4), (2, 3)}


@pytest.mark.parametrize("files_per_trigger", [1, 2, 128])
def test_streams_do_not_depend_on_file_batches(spark, tmp_path, files_per_trigger):
    t0 = dt.datetime(2010, 6, 10, 8, 0)
    landing = str(tmp_path / "in")
    # One delivery in three files, then an older one that arrives last.
    for i, (label, when) in enumerate([
        ("09-Jun-10", t0), ("05-May-10", t0), ("02-Jun-10", t0), ("02-Jun-10", t0 - dt.timedelta(days=3)),
    ]):
        _land(spark, landing, f"d{i}", [_row(label, str(i), 1, 1, when)], i)
    first = stream_first_deliveries(
        spark, f"{landing}/*", SCHEMA, str(tmp_path / "first"), str(tmp_path / "c1"), files_per_trigger=files_per_trigger
    )
    assert sorted(r.upc for r in first.collect()) == ["0", "1", "2", "3"]
    one_day = str(tmp_path / "day")
    for i, label in enumerate(["09-Jun-10", "05-May-10"]):
        _land(spark, one_day, f"d{i}", [_row(label, str(i), 1, 1, t0)], i)
    totals = stream_weekly_totals(
        spark, f"{one_day}/*", SCHEMA, str(tmp_path / "totals"), str(tmp_path / "c2"), files_per_trigger=files_per_trigger
    )
    assert {r.week: r.units for r in totals.collect()} == {dt.date(2010, 6, 9): 1, dt.date(2010, 5, 5): 1}


def test_all_arrivals_of_a_sale_meet_in_one_shuffle(spark):
    t0 = dt.datetime(2010, 6, 10, 8, 0)
    days = [0, 3, 22, 30, 50]
    rows = spark.createDataFrame([_row("09-Jun-10", "71", 5, d, t0 + dt.timedelta(days=d)) for d in days], SCHEMA)
    out = _emitted(rows.withColumns({"arrived": F.lit(True), "last": F.lit(None).cast("timestamp")}), 21)
    assert [a.batch_id for a in out.first().emitted] == [0, 22, 50]
    assert out._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_labels_looked_up_are_those_read_as_wednesdays(spark):
    days = spark.sql("select explode(sequence(date'1999-12-01', date'2100-01-31')) as day")
    labels = days.select(F.explode(F.array(*[F.date_format("day", f) for f in ("dd-MMM-yy", "d-MMM-yy", "yyyy-MM-dd")])).alias("week_end_date")).distinct()
    found = label_weeks(spark, labels, week_range(*LABEL_WEEKS))
    read = labels.withColumn("execution_date", exact_week(F.col("week_end_date"))).where("execution_date is not null")
    assert found.count() == read.count() == 5218 and found.exceptAll(read).isEmpty()
