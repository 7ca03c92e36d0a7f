"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import (
    csv_record, dump_escape, dump_unescape, normalize_upc, parse_report_timestamp, parse_week_label,
    report_date_text, week_label_kind,
)
from shelfwise.operators.conform import conform
from shelfwise.sources.csv_files import read_csv_header


def test_week_labels(spark):
    rows = [("07-Jan-09",), ("7-Jan-09",), ("07-JAN-09",), ("7-JAN-09",), ("31-Feb-09",), (" 07-Jan-09",), (None,)]
    df = spark.createDataFrame(rows, "label string")
    got = {r.label: (r.week, r.kind) for r in df.select(
        "label", parse_week_label(F.col("label")).alias("week"), week_label_kind(F.col("label")).alias("kind")
    ).collect()}
    d = dt.date(2009, 1, 7)
    assert got["07-Jan-09"] == (d, None)
    assert got["7-Jan-09"] == (d, "unpadded")
    assert got["07-JAN-09"] == (d, "case")
    assert got["7-JAN-09"] == (d, "other")
    assert got["31-Feb-09"] == (None, "other")
    assert got[" 07-Jan-09"] == (None, "other")
    assert got[None] == (None, "null")


def test_report_timestamps(spark):
    rows = [("24/05/2021 11:37",), ("4/5/2021 9:05",), ("31/02/2021 11:37",), ("2021-05-24",), ("4/5/21 9:05",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = {r.t: r.d for r in df.select("t", report_date_text(F.col("t")).alias("d")).collect()}
    assert got == {
        "24/05/2021 11:37": "2021-05-24", "4/5/2021 9:05": "2021-05-04", "31/02/2021 11:37": None,
        "2021-05-24": None, "4/5/21 9:05": None, None: None,
    }
    ts = df.select(parse_report_timestamp(F.col("t")).alias("ts")).where("t = '4/5/2021 9:05'").first().ts
    assert ts == dt.datetime(2021, 5, 4, 9, 5)


def test_normalize_upc(spark):
    rows = [("0071",), ("71",), ("000",), ("0A1",), (" 01",), (None,), ("0123",)]
    got = {r.u: r.n for r in spark.createDataFrame(rows, "u string").select("u", normalize_upc(F.col("u")).alias("n")).collect()}
    assert got == {"0071": "71", "71": "71", "000": "0", "0A1": "0A1", " 01": " 01", None: None, "0123": "123"}


def test_conform_rules(spark):
    # Made-up text rows as a delimited load would receive them.
    rows = [("1.0", "123456789.00", "TEX", ""), ("abc", "1.005", "AB", "7"), ("99999999999", "x", None, "-3")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    got = conform(df, [("a", "int"), ("b", "decimal(10,2)"), ("c", "varchar(2)"), ("d", "int")]).collect()
    assert [tuple(r) for r in got] == [
        (1, None, "TE", None), (None, Decimal("1.01"), "AB", 7), (None, None, None, -3),
    ]


text = st.text(alphabet=st.sampled_from(list("ab\\\t\n\r N\"',é ")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), text), min_size=1, max_size=6))
def test_dump_fields_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    enc = df.select("v", dump_escape(F.col("v")).alias("e"))
    for r in enc.select("v", "e", dump_unescape(F.col("e")).alias("back")).collect():
        assert "\t" not in r.e and "\n" not in r.e and "\r" not in r.e
        assert r.back == r.v


def test_csv_records_round_trip(spark, tmp_path):
    # Made-up product names with commas, quotes, outer spaces, newlines and non-ASCII letters.
    rows = [("1", 'a, "b"', " x "), ("2", "line1\nline2", ""), ("3", None, "Café"), ("4", "plain", 'q"')]
    df = spark.createDataFrame(rows, "id string, name string, note string")
    recs = df.select(csv_record([F.col(c) for c in df.columns]).alias("line"))
    header = spark.createDataFrame([("id,name,note",)], "line string")
    header.union(recs).coalesce(1).write.option("lineSep", "\n").text(str(tmp_path / "csv"))
    back = read_csv_header(spark, str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_read_csv_without_header_and_with_inference(spark, tmp_path):
    from shelfwise.sources.csv_files import read_csv
    from shelfwise.sources.json_documents import read_json_documents

    # Made-up export lines.
    (tmp_path / "a.csv").write_text('1,"x, y",2.50\n2,,3\n')
    plain = read_csv(spark, str(tmp_path / "a.csv"), header=False)
    assert [tuple(r) for r in plain.orderBy("_c0").collect()] == [("1", "x, y", "2.50"), ("2", None, "3")]
    typed = read_csv(spark, str(tmp_path / "a.csv"), header=False, infer_schema=True)
    assert typed.schema["_c0"].dataType.simpleString() == "int"
    (tmp_path / "doc.json").write_text('{"UpdateDate": "24/05/2021 11:37",\n "Source": {"agency": "x", "revision": 2}}')
    doc = read_json_documents(spark, str(tmp_path / "doc.json")).first()
    assert doc.UpdateDate == "24/05/2021 11:37" and doc.Source.revision == 2
