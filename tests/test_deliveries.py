"""Delivery gaps on made-up sales: a gap, a store that stopped, odd labels and repeats."""

from __future__ import annotations

import datetime as dt

from shelfwise.plans.deliveries import store_delivery_gaps


def test_store_delivery_gaps(spark):
    delivered = [(1, "06-Jan-10"), (1, "13-JAN-10"), (1, "3-Feb-10"), (1, "06-Jan-10"), (1, "22-Jan-10"), (2, "06-Jan-10"), (3, "03-Feb-10"),
                 (1, "17-Feb-10"), (None, "20-Jan-10"), (2, None), (2, "31-Feb-10"), (4, "10-Feb-10"), (4, "17-Feb-10")]
    rows = store_delivery_gaps(spark.createDataFrame(delivered, "store_num bigint, week_end_date string"))

    def day(month, number):
        return dt.date(2010, month, number)

    assert {tuple(r) for r in rows.collect()} == {
        (1, day(1, 20), day(1, 27), 2, False), (1, day(2, 10), day(2, 10), 1, False),
        (2, day(1, 13), day(2, 17), 6, True), (3, day(2, 10), day(2, 17), 2, True),
    }
    assert store_delivery_gaps(spark.createDataFrame([], "store_num bigint, week_end_date string")).count() == 0
