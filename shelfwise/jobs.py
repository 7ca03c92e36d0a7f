"""Ready-to-run jobs.

Each job takes a SparkSession and the folder holding the source tables
(``movement``, ``products``, ``stores``, ``report_fetches`` as
``<name>.parquet``) and returns a DataFrame. Jobs that load tables do so in a
fresh warehouse database and zone folder under the session's
``spark.checkpoint.dir`` and return what the tables hold afterwards; the files
outlive the call, so the result can be read lazily.

Run dates are those of the sample deliveries: the sales weeks 2009-01-14 to
2011-12-28, the product dumps of 2012-01-05 and report days of 2021-2022.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date
from shelfwise.operators import conform as conform_ops
from shelfwise.operators import projection
from shelfwise.operators.joins import join_product_lookup as join_products
from shelfwise.plans import (
    assortment, deliveries, forecast, growth, loads, product_as_of, product_history, promotions, products as product_plans, reports, sales, sales_cube as cube,
    stores as store_plans,
)
from shelfwise.plans.oracle_sql import (
    LATEST_DUMP as LATEST_DUMP_SQL, SALES_CTE, backfill_sql, conformed_facts_sql, product_transactions_sql, upc_sql, week_sql,
)
from shelfwise.schemas import EXPORT_COLUMNS, PRODUCT_DUMP_COLUMNS, PRODUCT_TRANSACTIONS
from shelfwise.sinks.run_log import RunLog
from shelfwise.sinks.warehouse import Warehouse
from shelfwise.sinks.zones import LANDING, Zones
from shelfwise.sources.dumps import export_lines, write_dump
from shelfwise.sources.tables import read_table
from shelfwise.workspace import new_name, new_run_dir

# The latest product dump of the sample data; analyses take categories from it.
LATEST_DUMP = "2012-01-05 07:00:00"
# The full range of sales weeks (Wednesdays) a backfill covers.
BACKFILL_START, BACKFILL_END = "2009-01-07", "2012-01-04"
# The sample run: loads the week ending Wednesday 2010-06-09.
RUN_DATE = "2010-06-10"
# First and last sales week of each yearly append.
YEARS_OF_WEEKS = [("2009-01-07", "2009-12-30"), ("2010-01-06", "2010-12-29"), ("2011-01-05", "2012-01-04")]
# The first week of the quarter that is forecast.
FORECAST_START = "2011-10-12"
NEXT_RUN_DATE = "2010-06-17"
REPORT_RUN_DATE = "2021-08-15"


class Environment:
    """A warehouse database and zone folder for one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self.warehouse = Warehouse(spark, new_name(job), f"{self.root}/warehouse")
        self.zones = Zones(spark, f"{self.root}/zones")


def _movement(spark, d):
    return read_table(spark, d, "movement")


def _products(spark, d):
    return read_table(spark, d, "products")


def _stores(spark, d):
    return read_table(spark, d, "stores")


def _fetches(spark, d):
    return read_table(spark, d, "report_fetches")


# --------------------------------------------------------------------------
# Analyses


def weekly_store_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week and store: distinct sales, units, visits and spend."""
    return sales.weekly_store_totals(_movement(spark, source_dir))


def weekly_product_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week and product: units, spend and the number of stores selling it."""
    return sales.weekly_product_totals(_movement(spark, source_dir))


def weekly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week and product category (latest dump): sales, units and spend; unknown codes in category null."""
    return sales.weekly_category_sales(_movement(spark, source_dir), _products(spark, source_dir), LATEST_DUMP)


def category_share_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's share of its category's units in each week (known products only)."""
    return sales.category_share_weekly(_movement(spark, source_dir), _products(spark, source_dir), LATEST_DUMP)


def segment_weekly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week and store segment (trimmed, upper case): stores with sales, sales, units and spend."""
    return sales.segment_weekly_sales(_movement(spark, source_dir), _stores(spark, source_dir))


def promo_lift_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average units per sale under feature, display, temporary price cut or no promotion, and the lift over no promotion, per category."""
    return sales.promo_lift_by_category(_movement(spark, source_dir), _products(spark, source_dir), LATEST_DUMP)


def product_price_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product over all weeks: shelf and regular price range, mean shelf price, weeks and sales."""
    return sales.product_price_range(_movement(spark, source_dir))


def discount_depth_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week: priced sales, those below their regular price, and the mean and greatest discount depth."""
    return sales.discount_depth_by_week(_movement(spark, source_dir))


def top_products_per_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest spend in each week (ties by code)."""
    return sales.top_products_per_week(_movement(spark, source_dir))


def product_week_over_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's weekly units next to those of the week before and the change."""
    return sales.product_week_over_week(_movement(spark, source_dir))


def store_product_cumulative_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of units per store and product over the weeks."""
    return sales.store_product_cumulative_units(_movement(spark, source_dir))


def price_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile shelf price per category (exact)."""
    return sales.price_quantiles_by_category(_movement(spark, source_dir), _products(spark, source_dir), LATEST_DUMP)


def price_elasticity_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constant-elasticity demand fit per category: least squares of ln(units) on ln(price)."""
    return sales.price_elasticity_by_category(_movement(spark, source_dir), _products(spark, source_dir), LATEST_DUMP)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose units reach 1% of all positive units, with their units."""
    return sales.approx_top_products(_movement(spark, source_dir))


def approx_distinct_upcs_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct products sold per store (HyperLogLog, exact for small stores) and its rows."""
    return sales.approx_distinct_upcs_per_store(_movement(spark, source_dir))


def late_arrival_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week: delivered rows, rows more than 7 days late, the longest delay and delivery batches."""
    return sales.late_arrival_summary(_movement(spark, source_dir))


def week_label_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose week label is not canonical, by the week meant and the kind of difference."""
    return sales.week_label_anomalies(_movement(spark, source_dir))


def movement_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sale delivered once or more, with its first delivery and delivery count."""
    return sales.duplicate_sales(_movement(spark, source_dir))


def unmatched_movement_upcs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold codes that no product dump knows (the product join would drop them), with volume and weeks."""
    return sales.unmatched_movement_upcs(_movement(spark, source_dir), _products(spark, source_dir))


def upc_normalize_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sold code: whether it matches the latest dump as is and after removing leading zeros."""
    return sales.upc_normalize_match(_movement(spark, source_dir), _products(spark, source_dir), LATEST_DUMP)


def duplicate_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes occurring more than once within a dump (they would multiply joined sales)."""
    return product_plans.duplicate_product_keys(_products(spark, source_dir))


def product_dump_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products added, removed or changed between consecutive product dumps."""
    return product_plans.product_dump_changes(_products(spark, source_dir))


def size_to_litres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product row's package size in litres with its conversion status."""
    return product_plans.size_to_litres_rows(_products(spark, source_dir))


def expect_size_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 0 to 2 litre size check per product dump: counts and verdict."""
    return product_plans.expect_size_between(_products(spark, source_dir))


def size_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product dump: may it load ('ok'), or is it 'unparseable' or 'out_of_range'."""
    return product_plans.size_gate(_products(spark, source_dir))


def store_code_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store rows a table load would change or reject, with the list of problems."""
    return store_plans.store_code_anomalies(_stores(spark, source_dir))


def report_json_to_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each parsed report document as one row of typed fields."""
    return reports.report_json_to_rows(_fetches(spark, source_dir))


def normalize_report_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each parsed report's update time as an ISO date, flagged when missing or impossible."""
    return reports.normalize_report_date(_fetches(spark, source_dir))


def filter_report_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report documents whose own update date is the run date (2021-08-15)."""
    return reports.filter_report_date(_fetches(spark, source_dir), REPORT_RUN_DATE)


def report_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per area and report day; the latest valid fetch wins."""
    return reports.report_daily_series(_fetches(spark, source_dir))


def report_rolling_new_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day rolling mean of new cases per area over the days present."""
    return reports.report_rolling_new_cases(_fetches(spark, source_dir))


def report_series_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area and report day: whether the running case total agrees with the day's new cases."""
    return reports.report_series_consistency(_fetches(spark, source_dir))


def report_fetch_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fetch day, fetches that could not be loaded, by reason."""
    return reports.report_fetch_failures(_fetches(spark, source_dir))


def store_sales_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week and store segment: spend per square foot of sales area and per parking space."""
    return sales.store_sales_density(_movement(spark, source_dir), _stores(spark, source_dir))


def late_row_quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery batch: rows the streamed fact load would quarantine, by reason."""
    return sales.late_row_quarantine_report(_movement(spark, source_dir))


def product_lookup_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each product's lookup rows across the accepted dumps, with its validity."""
    return product_history.product_lookup_history(_products(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by month, store segment and product category with all subtotals, and stores and products counted exactly."""
    return cube.sales_cube(_movement(spark, source_dir), _products(spark, source_dir), _stores(spark, source_dir), LATEST_DUMP)


def store_delivery_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken runs of weeks for which a store delivered no sales."""
    return deliveries.store_delivery_gaps(_movement(spark, source_dir))


def comparable_store_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week, growth of spend over a year in the stores that sold in both years."""
    return growth.comparable_store_growth(_movement(spark, source_dir))


def spend_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's change in spend from 2010 to 2011 by new and lost products, volume, mix and price."""
    return growth.spend_change_drivers(_movement(spark, source_dir), _products(spark, source_dir), 2011, LATEST_DUMP)


def category_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price index per product category on like-for-like products."""
    return growth.category_price_index(_movement(spark, source_dir), _products(spark, source_dir), LATEST_DUMP)


def weekly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units expected of every sale from 2011-10-12 to 2012-01-04, learned from the weeks before."""
    env = Environment(spark, "weekly_demand_forecast")
    return forecast.weekly_demand_forecast(_movement(spark, source_dir), env.root, FORECAST_START)


def assortment_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that most stores of a segment sold from 2011-10-12 to 2012-01-04, per store of the segment that did not."""
    return assortment.assortment_gaps(
        _movement(spark, source_dir), _products(spark, source_dir), _stores(spark, source_dir), FORECAST_START, BACKFILL_END, LATEST_DUMP
    )


def promotion_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of every promotion of a product in a store, and of the rest of its category, against the weeks before."""
    return promotions.promotion_results(_movement(spark, source_dir), _products(spark, source_dir), LATEST_DUMP)


def report_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """A complete daily series of new cases and deaths per area, gaps filled from the running totals."""
    return reports.report_gap_fill(_fetches(spark, source_dir))


def sales_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the distinct sales once, partitioned by week, for the analyses to share."""
    env = Environment(spark, "sales_snapshot")
    return sales.materialize_sales(spark, _movement(spark, source_dir), f"{env.root}/sales")


# --------------------------------------------------------------------------
# Projections and joins


def select_fact_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve export columns of every sales row, in export order."""
    return projection.select_columns(_movement(spark, source_dir), EXPORT_COLUMNS)


def filter_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weeks of two runs: 2009-01-08 (no rows carry its label) and 2011-12-29."""
    m = _movement(spark, source_dir)
    out = None
    for run in ("2009-01-08", "2011-12-29"):
        part = projection.filter_week(m, run).select(F.lit(as_date(run)).alias("run_date"), *m.columns)
        out = part if out is None else out.unionByName(part)
    return out


def join_product_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row joined to the latest product dump by normalised code (inner join)."""
    facts = _movement(spark, source_dir).select("upc", "store_num", "week_end_date", "units", "price")
    dim = sales.dump_rows(_products(spark, source_dir), LATEST_DUMP).select("upc", "description", "category")
    return join_products(facts, dim)


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten rows of the latest product dump in a repeatable order."""
    dump = sales.dump_rows(_products(spark, source_dir), LATEST_DUMP).select(*PRODUCT_DUMP_COLUMNS)
    return projection.preview_rows(dump, 10)


def map_column_udf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product descriptions mapped by a caller's pandas function (outer spaces
    stripped, runs of white space collapsed), keeping the column position."""
    def tidy(s):
        return s.str.strip().str.replace(r"\s+", " ", regex=True)

    return projection.map_column(_products(spark, source_dir), "description", tidy, "string")


# --------------------------------------------------------------------------
# Text exports


def table_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store table as dump lines, written to a folder and read back."""
    env = Environment(spark, "table_export")
    path = env.zones.publish_dump(_stores(spark, source_dir), LANDING, "store")
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest product dump as headerless CSV records, written to the cleaned zone."""
    from shelfwise.functions.text import csv_record

    env = Environment(spark, "write_csv")
    dump = sales.dump_rows(_products(spark, source_dir), LATEST_DUMP).select(*PRODUCT_DUMP_COLUMNS)
    records = dump.select(csv_record([F.col(c) for c in PRODUCT_DUMP_COLUMNS]).alias("record"))
    env.zones.publish_csv_records(records, "cleaned", "product")
    return records


# --------------------------------------------------------------------------
# Sales fact loads


def weekly_movement_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the week ending 2010-06-09 into its fact partition, with raw and cleaned copies."""
    env = Environment(spark, "weekly_movement_load")
    return loads.weekly_movement_load(spark, _movement(spark, source_dir), env.warehouse, env.zones, RUN_DATE)


def movement_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every week from 2009-01-07 to 2012-01-04 in one scan; returns the fact table."""
    env = Environment(spark, "movement_backfill")
    return loads.movement_backfill(spark, _movement(spark, source_dir), env.warehouse, BACKFILL_START, BACKFILL_END)


def filter_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the 2010-06-09 partition of the backfilled fact table."""
    env = Environment(spark, "filter_partition")
    table = loads.movement_backfill(spark, _movement(spark, source_dir), env.warehouse, BACKFILL_START, BACKFILL_END)
    return projection.filter_partition(table, "2010-06-09")


def overwrite_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load week 2010-06-09, then 2010-06-16, then 2010-06-09 from an empty batch."""
    env = Environment(spark, "overwrite_partition")
    m = _movement(spark, source_dir)
    loads.weekly_movement_load(spark, m, env.warehouse, env.zones, RUN_DATE)
    loads.weekly_movement_load(spark, m, env.warehouse, env.zones, NEXT_RUN_DATE)
    loads.weekly_movement_load(spark, m.limit(0), env.warehouse, env.zones, RUN_DATE)
    return env.warehouse.partition_counts(loads.FACT)


def movement_partition_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which wanted weekly partitions exist, and their rows, after a partial backfill."""
    env = Environment(spark, "movement_partition_readiness")
    loads.movement_backfill(spark, _movement(spark, source_dir), env.warehouse, "2009-01-14", "2011-06-29")
    wanted = loads.week_range(BACKFILL_START, BACKFILL_END)
    return loads.partition_readiness(spark, env.warehouse, loads.FACT, wanted)


def late_week_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-load each week from rows on time, then reload the weeks that received late rows."""
    env = Environment(spark, "late_week_reload")
    return loads.late_week_reload(
        spark, _movement(spark, source_dir), env.warehouse, f"{env.root}/first_load_counts",
        BACKFILL_START, BACKFILL_END,
    )


def publish_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish week '09-Jun-10' as transaction-2010-06-09, then '16-Jun-10' under the same name."""
    env = Environment(spark, "publish_zone")
    m = _movement(spark, source_dir)
    env.zones.publish(m.where(F.col("week_end_date") == "09-Jun-10"), LANDING, "transaction", "2010-06-09")
    env.zones.publish(m.where(F.col("week_end_date") == "16-Jun-10"), LANDING, "transaction", "2010-06-09")
    return env.zones.read(LANDING, "transaction", "2010-06-09")


# --------------------------------------------------------------------------
# Dimension loads


def product_dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process every product dump in order; per run, the lookup rows after it."""
    env = Environment(spark, "product_dimension_refresh")
    return loads.refresh_product_dimension_runs(spark, _products(spark, source_dir), env.warehouse, env.zones, in_turn=True)


def store_dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the store lookup with the store table, conformed to its declared types."""
    env = Environment(spark, "store_dimension_refresh")
    return loads.refresh_store_dimension(spark, _stores(spark, source_dir), env.warehouse, env.zones)


def overwrite_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all stores, then overwrite with the stores of segment exactly 'VALUE'."""
    env = Environment(spark, "overwrite_dimension")
    s = _stores(spark, source_dir)
    loads.refresh_store_dimension(spark, s, env.warehouse, env.zones, "store-all")
    return loads.refresh_store_dimension(
        spark, s.where(F.col("seg_value_name") == "VALUE"), env.warehouse, env.zones, "store-value"
    )


# --------------------------------------------------------------------------
# Product transactions


def _loaded_week_and_dimension(spark: SparkSession, source_dir: str, job: str, weeks: list[str]) -> Environment:
    env = Environment(spark, job)
    m = _movement(spark, source_dir)
    for run in weeks:
        loads.weekly_movement_load(spark, m, env.warehouse, env.zones, run)
    _refresh_products(spark, source_dir, env)
    return env


def _refresh_products(spark: SparkSession, source_dir: str, env: Environment) -> None:
    """Process every product dump up to the latest, leaving the last passing one loaded."""
    dumps = _products(spark, source_dir).where(F.col("dumped_at") <= F.to_timestamp(F.lit(LATEST_DUMP)))
    loads.refresh_product_dimension_runs(spark, dumps, env.warehouse, env.zones)


def product_transactions_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load week 2010-06-09 and the product lookup, then append that week's product transactions."""
    env = _loaded_week_and_dimension(spark, source_dir, "product_transactions_append", [RUN_DATE])
    return loads.product_transactions_append(env.warehouse, RUN_DATE)


def append_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append weeks 2010-06-09, 2010-06-16 and 2010-06-09 again (so it appears twice)."""
    env = _loaded_week_and_dimension(spark, source_dir, "append_partitions", [RUN_DATE, NEXT_RUN_DATE])
    for run in (RUN_DATE, NEXT_RUN_DATE, RUN_DATE):
        table = loads.product_transactions_append(env.warehouse, run)
    return table


def product_transactions_replace_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace-mode loads of weeks 2010-06-09, 2010-06-16 and 2010-06-09 again (no doubling)."""
    env = _loaded_week_and_dimension(spark, source_dir, "product_transactions_replace_week", [RUN_DATE, NEXT_RUN_DATE])
    for run in (RUN_DATE, NEXT_RUN_DATE, RUN_DATE):
        table = loads.product_transactions_append(env.warehouse, run, replace=True)
    return table


def _backfilled(spark: SparkSession, source_dir: str, job: str) -> Environment:
    env = Environment(spark, job)
    loads.movement_backfill(spark, _movement(spark, source_dir), env.warehouse, BACKFILL_START, BACKFILL_END)
    _refresh_products(spark, source_dir, env)
    loads.product_transactions_backfill(env.warehouse)
    return env


def _backfilled_transactions(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    return _backfilled(spark, source_dir, job).warehouse.table(loads.PRODUCT_TRANSACTIONS_TABLE)


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week, every delivered sales row accounted for from delivery to the product transactions table."""
    env = _backfilled(spark, source_dir, "load_reconciliation")
    return deliveries.load_reconciliation(_movement(spark, source_dir), env.warehouse)


def lookup_as_of_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfilled facts joined to the product lookup as it was at their week's end, from the stored history of older dumps."""
    env = Environment(spark, "lookup_as_of_week")
    facts = loads.movement_backfill(spark, _movement(spark, source_dir), env.warehouse, BACKFILL_START, BACKFILL_END)
    versions = product_as_of.store_product_versions(env.warehouse, read_table(spark, source_dir, "product_archive"))
    return product_as_of.lookup_as_of_week(facts, versions, loads.week_range(BACKFILL_START, BACKFILL_END))


def product_transactions_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product transactions of every backfilled week at once, one partition per week."""
    return _backfilled_transactions(spark, source_dir, "product_transactions_backfill")


def append_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append product transactions year by year; the second year breaks off before it is recorded and is
    repeated a week later, and the first year is asked for again at the end."""
    env = Environment(spark, "append_once")
    _refresh_products(spark, source_dir, env)
    wh, m = env.warehouse, _movement(spark, source_dir)
    runs = RunLog(wh, loads.PRODUCT_TRANSACTIONS_TABLE, PRODUCT_TRANSACTIONS, loads.PARTITION)
    first, second, third = (loads.week_range(*span) for span in YEARS_OF_WEEKS)
    loads.append_transactions_once(runs, wh, m, "2009", first, "2010-01-07")
    runs.write("2010", loads.transactions_of_weeks(wh, m, second, "2011-01-06"))  # never recorded
    loads.append_transactions_once(runs, wh, m, "2010", second, "2011-01-13")
    loads.append_transactions_once(runs, wh, m, "2011", third, "2012-01-12")
    loads.append_transactions_once(runs, wh, m, "2009", first, "2012-01-19")
    return runs.rows()


def product_transactions_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week and product description: rows, units, visits and price range."""
    return loads.product_transactions_summary(
        _backfilled_transactions(spark, source_dir, "product_transactions_summary")
    )


# --------------------------------------------------------------------------
# Daily reports


def daily_report_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the 2021-08-15 area reports into the report table, with raw, rejected and cleaned copies."""
    env = Environment(spark, "daily_report_load")
    return loads.daily_report_load(spark, _fetches(spark, source_dir), env.warehouse, env.zones, REPORT_RUN_DATE)


def replace_report_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace-mode loads of 2021-08-15, 2021-08-16, then 2021-08-15 again."""
    env = Environment(spark, "replace_report_date")
    f = _fetches(spark, source_dir)
    for run in (REPORT_RUN_DATE, "2021-08-16", REPORT_RUN_DATE):
        table = loads.daily_report_load(spark, f, env.warehouse, env.zones, run, replace=True)
    return table


REPORT_URL = "https://reports.example.test/api/open/today?area=A00000"


def land_raw_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the latest body of every report URL; return that of REPORT_URL."""
    env = Environment(spark, "land_raw_report")
    latest = reports.latest_bodies(_fetches(spark, source_dir))
    path = env.zones.publish(latest.select("area_code", "url", "body"), LANDING, "report_latest", partition_by=["area_code"])
    landed = spark.read.parquet(path)
    return landed.where(F.col("url") == REPORT_URL).select("area_code", "body")


def conform_movement_text(spark: SparkSession, text_rows: DataFrame) -> DataFrame:
    """Conform text sales rows to fact_transactions and add ``price10``."""
    from shelfwise.schemas import FACT_TRANSACTIONS

    c = conform_ops.conform(text_rows, FACT_TRANSACTIONS)
    return c.withColumn("price10", (F.col("price")).try_cast("decimal(10,2)"))


# --------------------------------------------------------------------------
# DuckDB reference SQL of the jobs above, over views named after the source tables.

SELECT_FACT_COLUMNS_SQL = (
    "SELECT week_end_date, store_num, upc, units, visits, hhs, spend, price, base_price, feature, "
    "display, tpr_only FROM movement"
)

FILTER_WEEK_SQL = """
SELECT DATE '2009-01-08' AS run_date, * FROM movement WHERE week_end_date = '07-Jan-09'
UNION ALL
SELECT DATE '2011-12-29' AS run_date, * FROM movement WHERE week_end_date = '28-Dec-11'
"""

JOIN_PRODUCT_LOOKUP_SQL = f"""
WITH p AS (SELECT {upc_sql()} AS upc_n, description, category FROM products WHERE dumped_at = {LATEST_DUMP_SQL})
SELECT p.upc_n AS upc, m.store_num, m.week_end_date, m.units, m.price, p.description, p.category
FROM movement m JOIN p ON {upc_sql('m.upc')} = p.upc_n
"""

WEEK_LABEL_ANOMALIES_SQL = f"""
WITH l AS (SELECT week_end_date AS label, {week_sql()} AS week FROM movement),
k AS (SELECT week, CASE WHEN label IS NULL THEN 'null'
                        WHEN label = strftime(week, '%d-%b-%y') THEN NULL
                        WHEN label = strftime(week, '%-d-%b-%y') THEN 'unpadded'
                        WHEN lower(label) = lower(strftime(week, '%d-%b-%y')) THEN 'case'
                        ELSE 'other' END AS kind FROM l)
SELECT week, kind, count(*) AS rows FROM k WHERE kind IS NOT NULL GROUP BY ALL
"""

APPROX_TOP_PRODUCTS_SQL = f"""
WITH u AS (SELECT {upc_sql()} AS upc, sum(units) AS units FROM movement
           WHERE upc IS NOT NULL AND units > 0 GROUP BY 1)
SELECT upc, CAST(units AS DOUBLE) AS est_units FROM u WHERE units >= 0.01 * (SELECT sum(units) FROM u)
"""

WEEKLY_MOVEMENT_LOAD_SQL = conformed_facts_sql("week_end_date = '09-Jun-10'", "DATE '2010-06-09'")
FILTER_PARTITION_SQL = WEEKLY_MOVEMENT_LOAD_SQL
MOVEMENT_BACKFILL_SQL = backfill_sql(BACKFILL_START, BACKFILL_END)

OVERWRITE_PARTITION_SQL = """
SELECT DATE '2010-06-09' AS execution_date, CAST(0 AS BIGINT) AS row_count
UNION ALL
SELECT DATE '2010-06-16', count(*) FROM movement WHERE week_end_date = '16-Jun-10'
"""

MOVEMENT_PARTITION_READINESS_SQL = f"""
WITH loaded AS ({backfill_sql('2009-01-14', '2011-06-29')}),
parts AS (SELECT CAST(w AS DATE) AS d FROM generate_series(DATE '2009-01-14', DATE '2011-06-29', INTERVAL 7 DAY) t(w)),
wanted AS (SELECT CAST(w AS DATE) AS d FROM generate_series(DATE '{BACKFILL_START}', DATE '{BACKFILL_END}', INTERVAL 7 DAY) t(w))
SELECT wanted.d AS wanted_date, parts.d IS NOT NULL AS present,
       CASE WHEN parts.d IS NOT NULL THEN (SELECT count(*) FROM loaded WHERE execution_date = wanted.d) END AS row_count
FROM wanted LEFT JOIN parts ON wanted.d = parts.d
"""

LATE_WEEK_RELOAD_SQL = f"""
WITH w AS (SELECT CAST(w AS DATE) AS d, strftime(w, '%d-%b-%y') AS label
           FROM generate_series(DATE '{BACKFILL_START}', DATE '{BACKFILL_END}', INTERVAL 7 DAY) t(w))
SELECT w.d AS week,
       count(*) FILTER (WHERE m.received_at < CAST(w.d + INTERVAL 2 DAY AS TIMESTAMPTZ)) AS first_rows,
       count(*) AS final_rows,
       count(*) FILTER (WHERE m.received_at >= CAST(w.d + INTERVAL 2 DAY AS TIMESTAMPTZ)) > 0 AS reloaded
FROM movement m JOIN w ON m.week_end_date = w.label
GROUP BY w.d
"""

PUBLISH_ZONE_SQL = "SELECT * FROM movement WHERE week_end_date = '16-Jun-10'"

STORE_DIMENSION_REFRESH_SQL = """
SELECT TRY_CAST(store_id AS INTEGER) AS store_id, left(store_name, 100) AS store_name,
       left(address_city_name, 300) AS address_city_name,
       left(address_state_prov_code, 2) AS address_state_prov_code, left(msa_code, 100) AS msa_code,
       left(seg_value_name, 100) AS seg_value_name, parking_space_qty, sales_area_size_num, avg_weekly_baskets
FROM stores
"""

OVERWRITE_DIMENSION_SQL = STORE_DIMENSION_REFRESH_SQL + " WHERE seg_value_name = 'VALUE'"

PRODUCT_TRANSACTIONS_APPEND_SQL = product_transactions_sql(
    conformed_facts_sql("week_end_date = '09-Jun-10'", "DATE '2010-06-09'")
)

APPEND_PARTITIONS_SQL = product_transactions_sql(
    conformed_facts_sql("week_end_date = '09-Jun-10'", "DATE '2010-06-09'")
    + " UNION ALL " + conformed_facts_sql("week_end_date = '09-Jun-10'", "DATE '2010-06-09'")
    + " UNION ALL " + conformed_facts_sql("week_end_date = '16-Jun-10'", "DATE '2010-06-16'")
)

PRODUCT_TRANSACTIONS_REPLACE_WEEK_SQL = product_transactions_sql(
    conformed_facts_sql("week_end_date IN ('09-Jun-10')", "DATE '2010-06-09'")
    + " UNION ALL " + conformed_facts_sql("week_end_date = '16-Jun-10'", "DATE '2010-06-16'")
)

PRODUCT_TRANSACTIONS_BACKFILL_SQL = product_transactions_sql(backfill_sql(BACKFILL_START, BACKFILL_END))

PRODUCT_TRANSACTIONS_SUMMARY_SQL = f"""
WITH t AS ({PRODUCT_TRANSACTIONS_BACKFILL_SQL})
SELECT execution_date, product_description, count(*) AS rows, sum(units) AS units, sum(visits) AS visits,
       min(price) AS min_price, max(price) AS max_price
FROM t GROUP BY ALL
"""


def _dump_field_sql(c: str) -> str:
    esc = f"replace(replace(replace(replace(CAST({c} AS VARCHAR), '\\', '\\\\'), chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r')"
    return f"coalesce({esc}, '\\N')"


TABLE_EXPORT_SQL = "SELECT concat_ws(chr(9), " + ", ".join(
    _dump_field_sql(c) for c in [
        "store_id", "store_name", "address_city_name", "address_state_prov_code", "msa_code", "seg_value_name",
        "parking_space_qty", "sales_area_size_num", "avg_weekly_baskets",
    ]
) + ") AS line FROM stores"


def _csv_field_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN '' "
        f"WHEN regexp_matches({c}, '[,\"\\r\\n]') OR starts_with({c}, ' ') OR ends_with({c}, ' ') OR {c} = '' "
        f"THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END"
    )


WRITE_CSV_SQL = (
    "SELECT " + " || ',' || ".join(_csv_field_sql(c) for c in PRODUCT_DUMP_COLUMNS)
    + f" AS record FROM products WHERE dumped_at = {LATEST_DUMP_SQL}"
)

LAND_RAW_REPORT_SQL = """
SELECT 'A00000' AS area_code, body FROM report_fetches
WHERE url = 'https://reports.example.test/api/open/today?area=A00000' AND body IS NOT NULL
ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
"""

SALES_SNAPSHOT_SQL = f"""
WITH {SALES_CTE}
SELECT week_end_date, store_num, upc_n AS upc, units, visits, hhs, spend, price, base_price, feature,
       display, tpr_only, extra_1, extra_2, week
FROM sales
"""

LOAD_RECONCILIATION_SQL = deliveries.load_reconciliation_sql(BACKFILL_START, BACKFILL_END)
LOOKUP_AS_OF_WEEK_SQL = product_as_of.lookup_as_of_week_sql(BACKFILL_START, BACKFILL_END)

APPEND_ONCE_SQL = " UNION ALL ".join(
    "(" + product_transactions_sql(backfill_sql(*span) + f" AND m.received_at < TIMESTAMPTZ '{moment} 00:00:00+00'") + ")"
    for span, moment in zip(YEARS_OF_WEEKS, ["2010-01-07", "2011-01-13", "2012-01-12"])
)
