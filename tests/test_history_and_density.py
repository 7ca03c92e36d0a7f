"""Lookup history, quarantine reasons, store density and report series checks on small rows built here."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from shelfwise.functions.dates import exact_week, quarantine_reason
from shelfwise.plans import sales

PRODUCT_SCHEMA = (
    "dumped_at timestamp, upc string, description string, manufacturer string, category string, "
    "sub_category string, product_size string"
)


def _t(h: int) -> dt.datetime:
    return dt.datetime(2012, 1, 5, h)


def test_quarantine_reason_agrees_with_the_streamed_rule(spark):
    labels = [
        ("14-Jan-09", None),          # canonical Wednesday: loaded
        ("7-Jan-09", "unpadded"),
        ("07-JAN-09", "case"),
        ("7-JAN-09", "other"),
        ("15-Jan-09", "not_wednesday"),
        ("31-Feb-09", "unreadable"),  # impossible date
        ("2009-01-14", "unreadable"),
        ("", "unreadable"),
        (None, "no_label"),
    ]
    df = spark.createDataFrame([(a,) for a, _ in labels], "label string")
    got = {
        r["label"]: (r["reason"], r["week"])
        for r in df.select("label", quarantine_reason(F.col("label")).alias("reason"),
                           exact_week(F.col("label")).alias("week")).collect()
    }
    for label, reason in labels:
        assert got[label][0] == reason, label
        assert (got[label][1] is None) == (reason is not None), label


def test_quarantine_report_counts_per_batch(spark):
    t0 = dt.datetime(2009, 1, 15, 6)
    rows = [
        (1, t0, "14-Jan-09"), (1, t0, "7-Jan-09"), (1, t0 + dt.timedelta(hours=1), "7-Jan-09"),
        (1, t0, None), (2, t0, "14-Jan-09"), (3, t0, "07-JAN-09"), (None, t0, None),
    ]
    movement = spark.createDataFrame(rows, "batch_id bigint, received_at timestamp, week_end_date string")
    got = {(r.batch_id, r.reason): (r.rows, r.batch_rows, r.received_at)
           for r in sales.late_row_quarantine_report(movement).collect()}
    assert got == {
        (1, "unpadded"): (2, 4, t0), (1, "no_label"): (1, 4, t0),
        (3, "case"): (1, 1, t0), (None, "no_label"): (1, 1, t0),
    }


def _replay(dumps: list[tuple[dt.datetime, list[tuple], bool]]) -> set[tuple]:
    """Brute force: walk the accepted dumps in order and open a version whenever a
    code's set of rows differs from the previous accepted dump."""
    accepted = [(t, rows) for t, rows, ok in sorted(dumps, key=lambda d: d[0]) if ok]
    states = [{} for _ in accepted]
    for i, (_, rows) in enumerate(accepted):
        for r in rows:
            states[i].setdefault(r[0], set()).add(r)
    out = set()
    codes = {c for s in states for c in s}
    for code in codes:
        i = 0
        while i < len(states):
            if code not in states[i]:
                i += 1
                continue
            j = i + 1
            while j < len(states) and states[j].get(code) == states[i][code]:
                j += 1
            valid_to = accepted[j][0] if j < len(states) else None
            for r in states[i][code]:
                out.add(r + (accepted[i][0], valid_to, valid_to is None))
            i = j
    return out


def test_store_density_pools_stores_with_known_area(spark):
    movement_schema = (
        "week_end_date string, store_num bigint, upc string, units int, visits int, hhs int, "
        "spend decimal(38,2), price decimal(38,2), base_price decimal(38,2), feature int, display int, "
        "tpr_only int, extra_1 string, extra_2 string, batch_id bigint, received_at timestamp"
    )
    t = dt.datetime(2009, 1, 15)
    d = decimal.Decimal

    def sale(store, upc, spend, batch=1):
        return ("14-Jan-09", store, upc, 1, 1, 1, d(spend), d("1.00"), d("1.00"), 0, 0, 0, None, None, batch, t)

    movement = spark.createDataFrame(
        [sale(1, "a", "10.00"), sale(1, "a", "10.00", batch=2),  # delivered twice: one sale
         sale(1, "b", "30.00"), sale(2, "a", "50.00"), sale(3, "a", "7.00"), sale(9, "a", "1.00")],
        movement_schema,
    )
    stores = spark.createDataFrame(
        [(1, "upscale ", 100, d("10")), (2, "UPSCALE", None, d("0")), (3, "VALUE", 70, None),
         (3, "VALUE", 80, d("5"))],  # store 3 repeats: the smallest values are taken
        "store_id bigint, seg_value_name string, sales_area_size_num int, parking_space_qty decimal(38,2)",
    )
    got = {r.segment: r for r in sales.store_sales_density(movement, stores).collect()}
    up = got["UPSCALE"]
    assert (up.stores, up.spend, up.sales_area, up.parking_spaces) == (2, d("90.00"), 100, d("10"))
    assert abs(up.spend_per_sq_ft - 0.4) < 1e-12 and abs(up.spend_per_parking_space - 4.0) < 1e-12
    val = got["VALUE"]
    assert (val.stores, val.sales_area, val.parking_spaces) == (1, 70, d("5"))
    assert abs(val.spend_per_sq_ft - 0.1) < 1e-12 and abs(val.spend_per_parking_space - 1.4) < 1e-12
    unknown = got[None]
    assert unknown.stores == 1 and unknown.spend_per_sq_ft is None and unknown.sales_area is None


def test_series_consistency_statuses(spark):
    from shelfwise.plans.reports import series_consistency

    d = dt.date
    # Made-up daily series of two areas.
    series = spark.createDataFrame(
        [("A", d(2021, 3, 1), 10, 10), ("A", d(2021, 3, 2), 15, 5), ("A", d(2021, 3, 3), 17, 3),
         ("A", d(2021, 3, 6), 20, 1), ("A", d(2021, 3, 8), 19, 0), ("A", d(2021, 3, 9), 21, None),
         ("B", d(2021, 3, 2), None, 4), ("B", d(2021, 3, 3), 9, 4)],
        "area_code string, report_date date, cases_total bigint, cases_new bigint",
    )
    got = {(r.area_code, r.report_date.day): (r.status, r.difference) for r in series_consistency(series).collect()}
    assert got == {
        ("A", 1): ("first", None), ("A", 2): ("consistent", 0), ("A", 3): ("mismatch", -1),
        ("A", 6): ("gap", None), ("A", 8): ("decrease", None), ("A", 9): ("missing_counts", None),
        ("B", 2): ("first", None), ("B", 3): ("missing_counts", None),
    }
