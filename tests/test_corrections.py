"""Small made-up inputs for cases that the sample tables do not hold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.codes import normalize_upc
from shelfwise.operators.projection import map_column
from shelfwise.plans.loads import convert_products, load_weeks
from shelfwise.plans.products import product_dump_changes
from shelfwise.plans.reports import parse_fetches
from shelfwise.plans.sales import product_week_over_week
from shelfwise.sinks.warehouse import Warehouse
from shelfwise.sources.csv_files import read_csv_header, read_csv_skip_title
from shelfwise.sources.delimited import read_delimited_table
from shelfwise.workspace import new_name, new_run_dir


def test_long_product_text_is_kept(spark):
    row = ("0071", "d" * 309, "m" * 150, "c", "s", "12 OZ")
    df = spark.createDataFrame([row], "upc string, description string, manufacturer string, category string, sub_category string, product_size string")
    got = convert_products(df).first()
    assert (got.description, got.manufacturer) == (row[1], row[2])


@pytest.mark.parametrize("body, is_object", [
    ('{"a": 1}', True), ('{"a": 1, "a": 2}', True), ('{"a": 1} x', False), ('{"a": 1}{"b": 2}', False),
    ('{"a": 1}, {"b": 2}', False), ('{"a": 1}, "end"', False), ("[1]", False), ("", False), ('{"a": ', False),
])
def test_body_must_be_one_json_object(spark, body, is_object):
    df = spark.createDataFrame([(1, 200, body)], "fetch_id bigint, http_status int, body string")
    assert parse_fetches(df).first().reason == ("no_date" if is_object else "not_json")


def test_range_load_empties_weeks_and_keeps_rows_when_a_write_fails(spark):
    wh = Warehouse(spark, new_name("ranges"), new_run_dir(spark, "ranges"))
    weeks = [dt.date(2010, 6, 2), dt.date(2010, 6, 9)]
    empty = spark.createDataFrame([], "week_end_date string, store_num int, upc string, units int, visits int, hhs int, spend decimal(38,2), "
                                      "price decimal(38,2), base_price decimal(38,2), feature int, display int, tpr_only int, execution_date date")

    def facts(*days):
        rows = [("x", 1, "1", 1, 1, 1, None, None, None, 0, 0, 0, d) for d in days]
        return spark.createDataFrame(rows, empty.schema)

    def counts():
        return {r.execution_date: r.row_count for r in wh.partition_counts("fact_transactions").collect()}

    load_weeks(wh, facts(*weeks), weeks)
    broken = facts(*weeks).withColumn("units", F.raise_error(F.lit("broken")).cast("int"))
    with pytest.raises(Exception, match="broken"):
        load_weeks(wh, broken, weeks)
    assert counts() == {weeks[0]: 1, weeks[1]: 1}
    load_weeks(wh, facts(weeks[1]), weeks)
    assert counts() == {weeks[0]: 0, weeks[1]: 1}


def test_previous_week_is_found_behind_other_days(spark):
    cols = "week_end_date string, store_num bigint, upc string, units int, visits int, hhs int, spend decimal(38,2), price decimal(38,2), " \
           "base_price decimal(38,2), feature int, display int, tpr_only int, extra_1 string, extra_2 string, batch_id bigint, received_at timestamp"
    rows = [(d, 1, "7", u, 1, 1, None, None, None, 0, 0, 0, None, None, 1, None) for d, u in (("09-Jun-10", 3), ("10-Jun-10", 4), ("16-Jun-10", 5))]
    got = {r.week.day: r.prev_units for r in product_week_over_week(spark.createDataFrame(rows, cols)).collect()}
    assert got == {9: None, 10: None, 16: 3}


def test_code_with_a_final_newline_is_not_all_digits(spark):
    df = spark.createDataFrame([("0071\n",), ("0071",)], "upc string")
    assert [r[0] for r in df.select(normalize_upc(F.col("upc"))).collect()] == ["0071\n", "71"]


def test_csv_columns_bind_by_name_in_every_file(spark, tmp_path):
    folder = tmp_path / "two exports"
    folder.mkdir()
    (folder / "a.csv").write_text('upc,name\n007," x, y"\n')
    (folder / "b.csv").write_text('name,upc\n"z\nz",008\nupc,\n')
    got = {(r.upc, r.name) for r in read_csv_header(spark, str(folder)).collect()}
    assert got == {("007", " x, y"), ("008", "z\nz"), (None, "upc")}


def test_titled_csv_columns_bind_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Sales, first part\nUPC,UNITS,,\n007,1,,\n")
    (tmp_path / "b.csv").write_text("Sales\nUNITS,UPC,,\n2,008,,\n")
    got = read_csv_skip_title(spark, [str(tmp_path / "*.csv")])
    assert {(r.UPC, r.UNITS) for r in got.collect()} == {("007", "1"), ("008", "2")}
    assert sorted(got.columns) == ["UNITS", "UPC"]


def test_changes_between_dumps(spark):
    first, second, third = (dt.datetime(2012, 1, d) for d in (5, 6, 7))
    rows = [(first, "1", "a"), (first, "1", "b"), (first, "2", "c"), (first, None, "n"),
            (second, "1", "b"), (second, "1", "b"), (second, "3", None), (second, None, "n"), (third, "3", None), (None, "9", "x")]
    df = spark.createDataFrame([(*r, "m", "c", "s", "1 LT") for r in rows], "dumped_at timestamp, upc string, description string, "
                               "manufacturer string, category string, sub_category string, product_size string")
    assert {tuple(r) for r in product_dump_changes(df).collect()} == {
        (second, "1", "changed", "a", "b"), (second, "2", "removed", "c", None), (second, "3", "added", None, None),
        (third, "1", "removed", "b", None), (third, None, "removed", "n", None),
    }


def test_map_column_keeps_the_other_columns(spark):
    df = spark.createDataFrame([(1, "a", 2), (3, None, 4)], "x int, y string, z int")
    for mapped in (map_column(df, "y", F.upper), map_column(df, "y", lambda s: s.str.upper(), "string")):
        assert mapped.columns == df.columns
        assert [tuple(r) for r in mapped.orderBy("x").collect()] == [(1, "A", 2), (3, None, 4)]
    with pytest.raises(ValueError, match="no column"):
        map_column(df, "w", F.upper)


def test_second_inferred_append_takes_the_types_of_the_table(spark):
    wh = Warehouse(spark, new_name("inferred"), new_run_dir(spark, "inferred"))
    wh.append_inferred("reports", spark.createDataFrame([("7", 1)], "area string, cases bigint"))
    wh.append_inferred("reports", spark.createDataFrame([(2, 8)], "cases int, area int"))
    wh.append_inferred("reports", spark.createDataFrame([("9",)], "area string"))
    assert {tuple(r) for r in wh.table("reports").collect()} == {("7", 1), ("8", 2), ("9", None)}
    with pytest.raises(ValueError, match="deaths"):
        wh.append_inferred("reports", spark.createDataFrame([("7", 1)], "area string, deaths int"))


@pytest.mark.parametrize("line", ["1", "1,a,2"])
def test_delimited_line_with_another_field_count_fails(spark, tmp_path, line):
    part = tmp_path / "execution_date=2010-06-09"
    part.mkdir()
    (part / "part-0").write_text(f"1,a\n{line}\n")
    table = read_delimited_table(spark, str(tmp_path), [("n", "int"), ("t", "string")])
    with pytest.raises(Exception, match="MALFORMED"):
        table.collect()
