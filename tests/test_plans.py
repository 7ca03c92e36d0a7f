"""Physical plans: pushed filters, pruned partitions, no Python in built-in steps."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from shelfwise import jobs
from shelfwise.operators import dedup
from shelfwise.operators.projection import filter_partition, filter_week
from shelfwise.plans import loads, sales
from shelfwise.sources.delimited import read_delimited_table, write_delimited_table
from shelfwise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_week_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(filter_week(read_table(spark, sf0001, "movement"), "2010-06-10"))
    assert "PushedFilters: [IsNotNull(week_end_date), EqualTo(week_end_date,09-Jun-10)]" in plan


def test_partition_read_is_pruned(spark, sf0001):
    env = jobs.Environment(spark, "test_prune")
    table = loads.movement_backfill(spark, read_table(spark, sf0001, "movement"), env.warehouse, "2010-06-02", "2010-06-16")
    plan = _plan(filter_partition(table, "2010-06-09"))
    assert "PartitionFilters: [isnotnull(execution_date" in plan and "2010-06-09" in plan


def test_analyses_stay_in_the_jvm(spark, sf0001):
    for name in ["weekly_store_totals", "weekly_category_sales", "price_elasticity_by_category",
                 "top_products_per_week", "report_daily_series", "size_to_litres", "product_dump_changes"]:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, name


def test_sales_are_aggregated_before_the_product_join(spark, sf0001):
    df = jobs.weekly_category_sales(spark, sf0001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join LeftOuter")
    assert join_at != -1
    assert "Aggregate [week" in plan[join_at:], "sales must be aggregated per week and product below the join"


def test_materialized_sales_give_the_same_analyses(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    movement = read_table(spark, odd, "movement")
    table = sales.materialize_sales(spark, movement, str(tmp_path / "sales"))
    products = read_table(spark, odd, "products")
    for fn, args in [(sales.weekly_store_totals, ()), (sales.top_products_per_week, ()),
                     (sales.weekly_category_sales, (products, jobs.LATEST_DUMP))]:
        a = sorted(map(repr, fn(movement, *args).collect()))
        b = sorted(map(repr, fn(table, *args).collect()))
        assert a == b, fn.__name__
    plan = _plan(sales.weekly_store_totals(table.where(F.col("week") == "2010-06-09")))
    assert "PartitionFilters" in plan and "2010-06-09" in plan


def test_salted_join_equals_plain_join(spark, odd):
    from pyspark.sql import functions as F

    from shelfwise.operators.joins import join_product_lookup
    from shelfwise.plans.sales import dump_rows

    facts = read_table(spark, odd, "movement").select("upc", "store_num", "units", "price")
    dim = dump_rows(read_table(spark, odd, "products"), jobs.LATEST_DUMP).select("upc", "description", "category")
    plain = join_product_lookup(facts, dim)
    salted = join_product_lookup(facts, dim, hot_share=0.001, buckets=7, force_salting=True)
    assert sorted(map(repr, plain.collect())) == sorted(map(repr, salted.collect()))
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert salted.columns == plain.columns == ["upc", "store_num", "units", "price", "description", "category"]
    hot = salted.where(F.col("upc") == "407100526384").count()
    assert hot == plain.where(F.col("upc") == "407100526384").count()


def test_lookup_of_a_week_is_not_gathered_in_the_driver(spark, sf0001):
    plan = _plan(jobs.lookup_as_of_week(spark, sf0001))
    assert "SortMergeJoin [upc" in plan


def test_sold_codes_are_summed_before_known_ones_are_left_out(spark, sf0001):
    plan = jobs.unmatched_movement_upcs(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Left")
    assert join_at != -1 and "count(1)" in plan[join_at:], "a code must reach the join as one row"


@pytest.mark.parametrize("name", [
    "comparable_store_growth", "category_price_index",
])
def test_sales_are_read_once(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert plan.count("FileScan parquet [week_end_date") == 1


def _compared_after_spreading(plan: str) -> bool:
    at = plan.find("Exchange hashpartitioning(week_end_date")
    return at != -1 and "Aggregate" not in plan[at:].split("FileScan")[0]


def test_deliveries_are_spread_before_they_are_collapsed(spark, sf0001):
    assert _compared_after_spreading(_plan(jobs.movement_dedup(spark, sf0001)))


def test_sales_are_spread_before_they_are_compared(spark, sf0001):
    assert _compared_after_spreading(_plan(sales.sales(read_table(spark, sf0001, "movement"))))


@pytest.mark.parametrize("name", [
    "discount_depth_by_week",
    "spend_change_drivers",
    "promo_lift_by_category",
    "category_share_weekly",
    "segment_weekly_sales",
    "store_sales_density",
    "top_products_per_week",
    "weekly_category_sales",
])
def test_analyses_spread_sales_before_they_compare_them(spark, sf0001, name):
    assert _compared_after_spreading(_plan(getattr(jobs, name)(spark, sf0001)))


@pytest.mark.parametrize("name", [
    "discount_depth_by_week",
    "spend_change_drivers",
    "promo_lift_by_category",
    "category_share_weekly",
    "segment_weekly_sales",
    "store_sales_density",
    "top_products_per_week",
    "weekly_category_sales",
])
def test_more_sales_are_compared_by_more_tasks(spark, sf0001, monkeypatch, name):
    monkeypatch.setattr(dedup, "TASK_ROWS", 500)
    tasks = -(-read_table(spark, sf0001, "movement").count() // 500)
    assert f", {tasks}), REPARTITION_BY_NUM" in _plan(getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name", [
    "spend_change_drivers",
    "promo_lift_by_category",
    "category_share_weekly",
    "segment_weekly_sales",
    "store_sales_density",
    "top_products_per_week",
    "weekly_category_sales",
])
def test_reading_tasks_write_many_sales_straight_out(spark, sf0001, monkeypatch, name):
    monkeypatch.setattr(dedup, "TASK_ROWS", 10)
    assert read_table(spark, sf0001, "movement").count() > 10 * 200
    assert ", 200), REPARTITION_BY_NUM" in _plan(getattr(jobs, name)(spark, sf0001))


def test_cube_repeats_each_sum_for_four_subsets_only(spark, sf0001):
    expands = [line for line in _plan(jobs.sales_cube(spark, sf0001)).splitlines() if "Expand [[" in line]
    assert expands and max(line.count("], [") for line in expands) == 4


def test_text_partitions_are_written_without_sorting(spark, tmp_path, monkeypatch):
    key, seen, csv = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", lambda self, *args: (seen.append(int(spark.conf.get(key))), csv(self, *args)))
    before = spark.conf.get(key)
    rows = spark.range(200).selectExpr("id", "date_add(date'2010-01-06', cast(id % 100 as int)) as execution_date")
    write_delimited_table(rows, str(tmp_path / "table"))
    assert seen[0] > 1 and spark.conf.get(key) == before
    assert sorted(map(tuple, read_delimited_table(spark, str(tmp_path / "table"), [("id", "bigint")]).collect())) == sorted(map(tuple, rows.collect()))
