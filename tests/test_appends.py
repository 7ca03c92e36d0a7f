"""Appends that run twice, break off or bring other column types, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from shelfwise.operators.types import common_type, detect_types, with_detected_types
from shelfwise.plans import loads
from shelfwise.sinks.run_log import RunLog
from shelfwise.sinks.warehouse import Warehouse
from shelfwise.sinks.zones import Zones
from shelfwise.sources.tables import read_table
from shelfwise.workspace import new_name, new_run_dir


@pytest.fixture
def wh(spark):
    return Warehouse(spark, new_name("appends"), new_run_dir(spark, "appends"))


@pytest.fixture
def runs(wh):
    return RunLog(wh, "sold", [("units", "int")], ("day", "date"))


def _units(spark, *pairs):
    return spark.createDataFrame([(u, dt.date(2010, 1, d)) for u, d in pairs], "units int, day date")


def _held(runs):
    return sorted((r.units, r.day.day) for r in runs.rows().collect())


def test_run_that_breaks_off_before_its_record(spark, runs, monkeypatch):
    assert runs.append_once("a", lambda: _units(spark, (1, 1), (1, 1), (2, 2)))

    def broken(run):
        raise OSError("connection lost")

    with monkeypatch.context() as broken_log:
        broken_log.setattr(runs, "record", broken)
        with pytest.raises(OSError):
            runs.append_once("b", lambda: _units(spark, (7, 1), (8, 5)))
    assert _held(runs) == [(1, 1), (1, 1), (2, 2)]  # readers never see the half-finished run
    assert runs.append_once("b", lambda: _units(spark, (9, 1)))  # the repeated run has no row for day 5
    assert _held(runs) == [(1, 1), (1, 1), (2, 2), (9, 1)]


def test_finished_run_is_not_repeated(spark, runs):
    assert runs.append_once("it's a", lambda: _units(spark, (1, 1)))
    assert not runs.append_once("it's a", lambda: pytest.fail("rows must not be made again"))
    assert runs.append_once("empty", lambda: _units(spark, (1, 1)).limit(0)) and not runs.append_once("empty", lambda: None)
    assert _held(runs) == [(1, 1)]


def test_appends_widen_the_table(spark, wh):
    def text(schema, *rows):
        return with_detected_types(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in schema.split())))

    wh.append_inferred("t", text("code price", ("12", "3"), (None, None)))
    assert [f.dataType for f in wh.table("t").schema] == [T.IntegerType(), T.IntegerType()]
    wh.append_inferred("t", text("price code", ("1.7", "9000000000")))
    wh.append_inferred("t", text("code price kind", ("007", "2.25", "x"), (" 7", None, None)), add_columns=True)
    rows = {tuple(r) for r in wh.table("t").collect()}
    assert rows == {("12", Decimal("3.00"), None), (None, None, None), ("9000000000", Decimal("1.70"), None), ("007", Decimal("2.25"), "x"), (" 7", None, None)}


def test_fractions_stay_when_the_table_has_integers(spark, wh):
    wh.append_inferred("t", spark.createDataFrame([(1,)], "v int"))
    wh.append_inferred("t", spark.createDataFrame([(1.7,)], "v double"))
    assert sorted(r.v for r in wh.table("t").collect()) == [1.0, 1.7]


def test_detected_types(spark):
    columns = {
        "a": (["1", "-2", None], T.IntegerType()), "b": (["1", "3000000000", "0"], T.LongType()), "c": (["1", "2.50", "-0.125"], T.DecimalType(4, 3)),
        "d": (["2010-01-31", None, "2010-02-01"], T.DateType()), "e": (["2010-02-31", None, None], T.StringType()), "f": (["01", "2", "3"], T.StringType()),
        "g": (["1e5", "2", "3"], T.StringType()), "h": ([None, None, None], T.NullType()), "i": (["9" * 30, "0.123456789", "1"], T.StringType()),
        "j": (["9" * 25, "1", "1"], T.DecimalType(25, 0)), "k.l": (["", "1", "2"], T.StringType()),
    }
    rows = spark.createDataFrame(list(zip(*[v for v, _ in columns.values()])), T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    assert detect_types(rows) == {c: t for c, (_, t) in columns.items()}


def test_common_types():
    assert common_type(T.IntegerType(), T.LongType()) == T.LongType()
    assert common_type(T.LongType(), T.DecimalType(4, 2)) == T.DecimalType(21, 2)
    assert common_type(T.DecimalType(38, 0), T.DecimalType(4, 2)) == T.StringType()
    assert common_type(T.LongType(), T.DoubleType()) == T.StringType()
    assert common_type(T.NullType(), T.DateType()) == T.DateType()


def test_lookup_is_replaced_for_every_passing_dump(spark, sf0001, wh, monkeypatch):
    """What a run returns comes from the table, so a write that loses rows shows."""
    products, zones = read_table(spark, sf0001, "products"), Zones(spark, new_run_dir(spark, "zones"))
    written, overwrite = [], Warehouse.overwrite_table
    monkeypatch.setattr(Warehouse, "overwrite_table", lambda self, table, df: (written.append(table), overwrite(self, table, df.limit(5))))
    runs = loads.refresh_product_dimension_runs(spark, products, wh, zones, in_turn=True).groupBy("run_dumped_at", "run_accepted").count().collect()
    assert len(written) == sum(r.run_accepted for r in runs) == 6
    assert [r["count"] for r in runs] == [5] * 8


def test_types_are_detected_with_few_patterns(spark, monkeypatch):
    rows = spark.createDataFrame([("7", "3.49"), ("-2147483649", "12"), (None, "-0.5")], "a string, b string")
    seen, first = [], type(rows).first
    monkeypatch.setattr(type(rows), "first", lambda df: (seen.append(df._jdf.queryExecution().optimizedPlan().toString()), first(df))[1])
    assert {c: t.simpleString() for c, t in detect_types(rows).items()} == {"a": "bigint", "b": "decimal(4,2)"}
    # One pattern for numbers and one for dates, tried only on values that are no whole numbers.
    assert seen[0].count("RLIKE") == 2 * len(rows.columns) and "regexp_extract" not in seen[0]
