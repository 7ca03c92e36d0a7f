"""Warehouse load pipelines.

Every pipeline lands its input raw first, then reads that landed snapshot back
for the cleaned copy and the table load, so the check, the cleaned copy and
the table all see the same data and the lineage of each stage is cut at a
written dataset (a lost executor recomputes from the snapshot, not from the
source).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.codes import normalize_upc
from shelfwise.functions.dates import as_date, format_week_label
from shelfwise.functions.text import csv_record, dump_line
from shelfwise.operators.conform import conform
from shelfwise.operators.joins import join_product_lookup
from shelfwise.operators.projection import filter_partition, filter_week, select_columns, week_end_for_run
from shelfwise.operators.quality import QualityGateError
from shelfwise.plans.products import SIZE_MAX_LITRES, SIZE_MIN_LITRES, with_litres
from shelfwise.plans.reports import invalid_fetches, valid_reports
from shelfwise.schemas import (
    DIM_PRODUCT_LOOKUP, DIM_STORE_LOOKUP, EXPORT_COLUMNS, FACT_TRANSACTIONS, PRODUCT_DUMP_COLUMNS,
    PRODUCT_TRANSACTIONS, REPORT_TABLE, STORE_DUMP_TYPES,
)
from shelfwise.sinks.run_log import RunLog
from shelfwise.sinks.warehouse import Warehouse
from shelfwise.sinks.zones import CLEANED, LANDING, Zones
from shelfwise.sources.dumps import parse_dump_lines, read_dump

FACT = "fact_transactions"
PRODUCT_DIM = "dim_product_lookup"
STORE_DIM = "dim_store_lookup"
PRODUCT_TRANSACTIONS_TABLE = "product_transactions"
REPORTS = "daily_reports"
PARTITION = ("execution_date", "date")


# --------------------------------------------------------------------------
# Sales facts


def conform_facts(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The twelve export columns conformed to fact_transactions; all-digit codes
    lose their leading zeros. Columns in ``keep`` (the partition) follow."""
    keep = keep or []
    c = conform(select_columns(rows, EXPORT_COLUMNS + keep), FACT_TRANSACTIONS, keep=keep)
    return c.withColumn("upc", normalize_upc(F.col("upc")))


def weekly_movement_load(spark: SparkSession, movement: DataFrame, wh: Warehouse, zones: Zones,
                         run_date: str | dt.date) -> DataFrame:
    """Load the run's week (run date - 1) into its fact partition.

    Lands the week's rows with all columns in the raw zone, writes the
    twelve-column cleaned copy, creates the table if missing and overwrites
    only that week's partition (an empty week leaves an existing, empty
    partition). Returns the rows of the partition.
    """
    week = week_end_for_run(run_date)
    raw_path = zones.publish(filter_week(movement, run_date), LANDING, "transaction", week)
    cleaned_path = zones.publish(select_columns(spark.read.parquet(raw_path)), CLEANED, "transaction", week)
    facts = conform_facts(spark.read.parquet(cleaned_path))
    wh.create_table(FACT, FACT_TRANSACTIONS, PARTITION)
    wh.overwrite_partition(FACT, facts, week)
    return filter_partition(wh.table(FACT), week)


def week_range(start: str | dt.date, end: str | dt.date, step_days: int = 7) -> list[dt.date]:
    """Week ends from ``start`` to ``end`` inclusive, every ``step_days``."""
    a, b = as_date(start), as_date(end)
    return [a + dt.timedelta(days=i) for i in range(0, (b - a).days + 1, step_days)]


def weeks_frame(spark: SparkSession, weeks: list[dt.date]) -> DataFrame:
    """(execution_date, label) for each week; one row per week of the range."""
    return spark.createDataFrame([(w,) for w in weeks], "execution_date date").withColumn(
        "label", format_week_label(F.col("execution_date"))
    )


def label_weeks(spark: SparkSession, movement: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """Sales rows whose label is exactly one of ``weeks`` formatted, with execution_date.

    The week list is a run parameter (one row per week of the range, not a
    function of the data), so it is broadcast and the sales scan is never
    shuffled.
    """
    w = weeks_frame(spark, weeks)
    return movement.join(F.broadcast(w), movement.week_end_date == w.label, "inner").drop("label")


def load_weeks(wh: Warehouse, facts: DataFrame, weeks: list[dt.date]) -> None:
    """Replace exactly the partitions of ``weeks`` with ``facts`` (execution_date last).

    Weeks with rows are overwritten in one write, so the old rows stay if it
    fails; weeks without rows are then left with an empty partition.
    Partitions outside the range are untouched; a rerun gives the same rows.
    """
    wh.create_table(FACT, FACT_TRANSACTIONS, PARTITION)
    wh.overwrite_partitions(FACT, facts, covered=weeks)


def movement_backfill(spark: SparkSession, movement: DataFrame, wh: Warehouse,
                      start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Load every week of [start, end] in one scan; equal to one weekly load per week."""
    weeks = week_range(start, end)
    rows = label_weeks(spark, movement, weeks)
    facts = conform_facts(rows, keep=["execution_date"])
    load_weeks(wh, facts, weeks)
    return wh.table(FACT)


def partition_readiness(spark: SparkSession, wh: Warehouse, table: str, wanted: list[dt.date]) -> DataFrame:
    """Per wanted date: whether its partition exists (an empty one counts) and its rows."""
    counts = wh.partition_counts(table).withColumn("present", F.lit(True))
    w = spark.createDataFrame([(d,) for d in wanted], "wanted_date date")
    j = w.join(counts, w.wanted_date == counts.execution_date, "left")
    return j.select(
        "wanted_date", F.coalesce(F.col("present"), F.lit(False)).alias("present"), "row_count"
    )


def late_week_reload(spark: SparkSession, movement: DataFrame, wh: Warehouse, snapshot_dir: str,
                     start: str | dt.date, end: str | dt.date, cutoff_days: int = 2) -> DataFrame:
    """First load each week from rows received before week + ``cutoff_days``,
    then reload only the weeks that received rows later.

    The first load's partition counts are written to ``snapshot_dir`` before
    the reload, so the report compares the first and the final table.
    """
    weeks = week_range(start, end)
    rows = label_weeks(spark, movement, weeks)
    cutoff = F.to_timestamp(F.date_add(F.col("execution_date"), cutoff_days))
    early = rows.where(F.col("received_at") < cutoff)
    load_weeks(wh, conform_facts(early, keep=["execution_date"]), weeks)
    wh.partition_counts(FACT).write.mode("overwrite").parquet(snapshot_dir)
    first = spark.read.parquet(snapshot_dir).withColumnRenamed("row_count", "first_rows")

    late_weeks = [
        r[0] for r in rows.where(F.col("received_at") >= cutoff).select("execution_date").distinct().collect()
    ]
    if late_weeks:
        reload = rows.where(F.col("execution_date").isin(late_weeks))
        wh.overwrite_partitions(FACT, conform_facts(reload, keep=["execution_date"]))
    final = wh.partition_counts(FACT).withColumnRenamed("row_count", "final_rows")
    late = spark.createDataFrame([(d,) for d in late_weeks], "execution_date date").withColumn("reloaded", F.lit(True))
    return (
        final.join(first, "execution_date", "left").join(F.broadcast(late), "execution_date", "left")
        .where(F.col("final_rows") > 0)
        .select(
            F.col("execution_date").alias("week"), F.coalesce("first_rows", F.lit(0)).alias("first_rows"),
            "final_rows", F.coalesce("reloaded", F.lit(False)).alias("reloaded"),
        )
    )


# --------------------------------------------------------------------------
# Dimensions

_DUMP_TIME = "yyyyMMddHHmmss_SSSSSS"
_PRODUCT_TEXT = [(c, "string") for c in PRODUCT_DUMP_COLUMNS]


def convert_products(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Product rows in table form: normalised code, text unchanged, size in litres rounded half up to two
    places. Columns in ``keep`` follow."""
    d = with_litres(rows)
    table = d.select(
        normalize_upc(F.col("upc")).alias("upc"), "description", "manufacturer", "category",
        "sub_category", F.col("stored").alias("product_size"), *(keep or []),
    )
    return conform(table, DIM_PRODUCT_LOOKUP, keep=keep)


def size_check(rows: DataFrame) -> DataFrame:
    """Counts of the size check: rows, missing, unexpected, unreadable; and success."""
    d = with_litres(rows)
    unexpected = (F.col("litres") < SIZE_MIN_LITRES) | (F.col("litres") > SIZE_MAX_LITRES)
    return d.agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count_if(F.col("litres").isNull() | F.isnan("litres")).alias("missing_count"),
        F.count_if(~F.isnan("litres") & unexpected).alias("unexpected_count"),
        F.count_if(F.col("status") == "error").alias("unreadable_count"),
    ).withColumn("success", (F.col("unexpected_count") == 0) & (F.col("unreadable_count") == 0))


def refresh_product_dimension(spark: SparkSession, dump: DataFrame, wh: Warehouse, zones: Zones,
                              name: str) -> dict:
    """Load one product dump: land raw, check sizes, then clean and replace the lookup.

    The raw dump always lands (as tab-separated dump text under ``name``). A
    dump with an unreadable size or a size outside [0, 2] litres raises
    :class:`QualityGateError` before any cleaned write; the table is then
    unchanged. Returns the check counts.
    """
    raw_path = zones.publish_dump(dump.select(*PRODUCT_DUMP_COLUMNS), LANDING, name)
    raw = read_dump(spark, raw_path, _PRODUCT_TEXT)
    result = size_check(raw).collect()[0].asDict()
    if not result["success"]:
        raise QualityGateError(f"product dump {name} rejected: {result}")
    table_rows = convert_products(raw)
    zones.publish_csv_records(
        table_rows.select(csv_record([F.col(c) for c in table_rows.columns]).alias("record")), CLEANED, name
    )
    wh.create_table(PRODUCT_DIM, DIM_PRODUCT_LOOKUP)
    wh.overwrite_table(PRODUCT_DIM, table_rows)
    return result


def refresh_product_dimension_runs(spark: SparkSession, products: DataFrame, wh: Warehouse,
                                   zones: Zones, in_turn: bool = False) -> DataFrame:
    """Process every dump of ``products`` in time order in one pass.

    Equivalent to calling :func:`refresh_product_dimension` once per dump in
    dumped_at order, but every stage is one distributed job over all dumps:
    all dumps land raw together (one folder per dump), one aggregate checks
    them all, the passing ones get cleaned copies, and the table ends holding
    the last passing dump. Only the verdicts (one row per dump) reach the
    driver. Returns, per run, the table rows after it (``run_dumped_at``,
    ``run_accepted``, then the table columns).

    With ``in_turn`` the table is replaced once for every passing dump, and the
    rows returned are those read back from it after each run; without, it is only
    written for the last one, as a catch-up over many dumps needs.
    """
    landing = zones.path(LANDING, "product_dumps")
    (
        products.select(
            dump_line([F.col(c) for c in PRODUCT_DUMP_COLUMNS]).alias("line"),
            F.date_format("dumped_at", _DUMP_TIME).alias("dump"),
        )
        .write.mode("overwrite").partitionBy("dump").option("lineSep", "\n").text(landing)
    )
    raw_lines = spark.read.schema("value string, dump string").option("lineSep", "\n").text(landing)
    raw = parse_dump_lines(raw_lines, _PRODUCT_TEXT, keep=["dump"])

    checked = with_litres(raw)
    unexpected = (F.col("litres") < SIZE_MIN_LITRES) | (F.col("litres") > SIZE_MAX_LITRES)
    report = checked.groupBy("dump").agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count_if(F.col("litres").isNull() | F.isnan("litres")).alias("missing_count"),
        F.count_if(~F.isnan("litres") & unexpected).alias("unexpected"),
        F.count_if(F.col("status") == "error").alias("unreadable"),
    ).withColumn("success", (F.col("unexpected") == 0) & (F.col("unreadable") == 0))
    # The range check of every dump, kept beside the landed dumps.
    report_path = zones.publish(report, LANDING, "product_dump_checks")
    verdicts = spark.read.parquet(report_path).collect()
    accepted = sorted(r["dump"] for r in verdicts if r["unreadable"] == 0 and r["unexpected"] == 0)
    runs = sorted(r["dump"] for r in verdicts)

    table_rows = convert_products(raw, keep=["dump"])
    good = table_rows.where(F.col("dump").isin(accepted))
    (
        good.select(csv_record([F.col(c) for c in DIM_PRODUCT_COLUMNS]).alias("record"), "dump")
        .write.mode("overwrite").partitionBy("dump").option("lineSep", "\n")
        .text(zones.path(CLEANED, "product_dumps"))
    )
    wh.create_table(PRODUCT_DIM, DIM_PRODUCT_LOOKUP)
    held = []
    for dump in accepted if in_turn else accepted[-1:]:
        wh.overwrite_table(PRODUCT_DIM, good.where(F.col("dump") == dump).select(*DIM_PRODUCT_COLUMNS))
        if in_turn:
            after = spark.read.parquet(zones.publish(wh.table(PRODUCT_DIM), CLEANED, f"product_lookup_{dump}"))
            held.append(after.withColumn("dump", F.lit(dump)))
    if held:
        good = reduce(DataFrame.unionByName, held)

    # Which dump's rows the table holds after each run (one row per run).
    plan, current = [], None
    for d in runs:
        if d in accepted:
            current = d
        plan.append((d, d in accepted, current))
    run_map = spark.createDataFrame(plan, "run string, run_accepted boolean, source string")
    out = good.join(F.broadcast(run_map), good.dump == run_map.source, "inner")
    return out.select(
        F.to_timestamp("run", _DUMP_TIME).alias("run_dumped_at"), "run_accepted", *DIM_PRODUCT_COLUMNS
    )


DIM_PRODUCT_COLUMNS = [n for n, _ in DIM_PRODUCT_LOOKUP]


def refresh_store_dimension(spark: SparkSession, stores: DataFrame, wh: Warehouse, zones: Zones,
                            name: str = "store") -> DataFrame:
    """Land the store table as a dump, conform it, write the cleaned copy and
    replace the whole store lookup. Returns the table."""
    raw_path = zones.publish_dump(stores, LANDING, name)
    table_rows = conform(read_dump(spark, raw_path, STORE_DUMP_TYPES), DIM_STORE_LOOKUP)
    zones.publish_csv_records(
        table_rows.select(csv_record([F.col(c) for c in table_rows.columns]).alias("record")), CLEANED, name
    )
    wh.create_table(STORE_DIM, DIM_STORE_LOOKUP)
    wh.overwrite_table(STORE_DIM, table_rows)
    return wh.table(STORE_DIM)


# --------------------------------------------------------------------------
# Product transactions


def product_transaction_rows(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows joined to product descriptions, in product_transactions form."""
    j = join_product_lookup(
        facts.select("upc", "price", "units", "visits", "execution_date"),
        products.select("upc", "description"),
    )
    return j.select(
        F.col("description").alias("product_description"),
        (F.col("price")).try_cast("decimal(10,2)").alias("price"),
        "units", "visits", "execution_date",
    )


def product_transactions_append(wh: Warehouse, run_date: str | dt.date, replace: bool = False) -> DataFrame:
    """Append (or, with ``replace``, overwrite) the run week's product transactions.

    Refuses to run unless the fact partition of the week exists; reads only
    that partition.
    """
    week = week_end_for_run(run_date)
    wh.require_partitions(FACT, [week])
    wh.create_table(PRODUCT_TRANSACTIONS_TABLE, PRODUCT_TRANSACTIONS, PARTITION)
    rows = product_transaction_rows(filter_partition(wh.table(FACT), week), wh.table(PRODUCT_DIM))
    if replace:
        wh.overwrite_partition(PRODUCT_TRANSACTIONS_TABLE, rows.drop("execution_date"), week)
    else:
        wh.append(PRODUCT_TRANSACTIONS_TABLE, rows)
    return wh.table(PRODUCT_TRANSACTIONS_TABLE)


def product_transactions_backfill(wh: Warehouse) -> DataFrame:
    """Build product transactions for every loaded week at once; reruns replace
    the weeks they cover."""
    wh.create_table(PRODUCT_TRANSACTIONS_TABLE, PRODUCT_TRANSACTIONS, PARTITION)
    rows = product_transaction_rows(wh.table(FACT), wh.table(PRODUCT_DIM))
    covered = {r[0] for t in (FACT, PRODUCT_TRANSACTIONS_TABLE) for r in wh.partitions(t).collect()}
    wh.overwrite_partitions(PRODUCT_TRANSACTIONS_TABLE, rows, covered=sorted(covered))
    return wh.table(PRODUCT_TRANSACTIONS_TABLE)


def append_transactions_once(runs: RunLog, wh: Warehouse, movement: DataFrame, run: str, weeks: list[dt.date],
                             moment: str | dt.date) -> bool:
    """Append the product transactions of ``weeks`` unless ``run`` has finished before.

    Takes the sales rows received before ``moment`` (a day's start) and the current
    product lookup. Returns whether anything was done.
    """
    return runs.append_once(run, lambda: transactions_of_weeks(wh, movement, weeks, moment))


def transactions_of_weeks(wh: Warehouse, movement: DataFrame, weeks: list[dt.date], moment: str | dt.date) -> DataFrame:
    """Product transactions of ``weeks`` from the sales rows received before ``moment``."""
    received = movement.where(F.col("received_at") < F.to_timestamp(F.lit(as_date(moment))))
    facts = conform_facts(label_weeks(movement.sparkSession, received, weeks), keep=["execution_date"])
    return product_transaction_rows(facts, wh.table(PRODUCT_DIM))


def product_transactions_summary(transactions: DataFrame) -> DataFrame:
    """Per week and product description: rows, units, visits, price range."""
    return transactions.groupBy("execution_date", "product_description").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("units").alias("units"), F.sum("visits").alias("visits"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
    )


# --------------------------------------------------------------------------
# Daily reports

REPORT_COLUMNS = [n for n, _ in REPORT_TABLE]


def daily_report_load(spark: SparkSession, fetches: DataFrame, wh: Warehouse, zones: Zones,
                      run_date: str | dt.date, replace: bool = False) -> DataFrame:
    """Load the run date's area reports into the report table.

    Lands the raw responses, sets aside those that cannot be parsed (with the
    reason), writes the parsed documents as CSV to the landing zone, writes the
    run date's rows to the cleaned zone under a dated name, and appends them to
    the report table (created if missing, partitioned by UpdateDate). With
    ``replace`` the run date's partition is overwritten instead, so a rerun
    does not double it. Returns the table.
    """
    d = as_date(run_date)
    raw_path = zones.publish(
        fetches.select("fetch_id", "fetched_at", "url", "http_status", "body"), LANDING, "report_fetches", d
    )
    raw = spark.read.parquet(raw_path)
    zones.publish(invalid_fetches(raw), LANDING, "report_rejects", d)
    docs = valid_reports(raw)
    csv_path = zones.path(LANDING, "report_csv", d)
    (
        docs.select("fetch_id", "fetched_at", *REPORT_COLUMNS)
        .withColumn("Source", F.to_json("Source"))
        .write.mode("overwrite").option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(csv_path)
    )
    day = docs.where(F.col("UpdateDate") == F.lit(d)).select(*REPORT_COLUMNS)
    cleaned = spark.read.parquet(zones.publish(day, CLEANED, "report", d))
    table_cols = [c for c in REPORT_TABLE if c[0] != "UpdateDate"]
    wh.create_table(REPORTS, table_cols, ("UpdateDate", "date"))
    data_cols = [n for n, _ in table_cols]
    if replace:
        wh.overwrite_partition(REPORTS, cleaned.select(*data_cols), d, column="UpdateDate")
    else:
        wh.append(REPORTS, cleaned.select(*data_cols, "UpdateDate"))
    return wh.table(REPORTS).select(*REPORT_COLUMNS)
