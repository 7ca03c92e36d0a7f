"""What was delivered, what is missing, and where every delivered sales row went."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.codes import normalize_upc
from shelfwise.functions.dates import parse_week_label
from shelfwise.plans.loads import FACT, PRODUCT_DIM, PRODUCT_TRANSACTIONS_TABLE
from shelfwise.plans.oracle_sql import PRODUCT_LOOKUP_CTE, backfill_sql, week_sql
from shelfwise.sinks.warehouse import Warehouse

WEDNESDAY = 4  # of dayofweek(), which starts with Sunday as 1


def store_delivery_gaps(movement: DataFrame) -> DataFrame:
    """Unbroken runs of weeks for which a store delivered nothing, up to the latest week of any store.

    A gap lies between two delivered weeks that are more than 7 days apart, so
    only the weeks that did arrive are looked at. ``still_missing`` marks stores
    that have stopped delivering.
    """
    week = parse_week_label(F.col("week_end_date"))
    delivered = movement.select("store_num", week.alias("week")).where(
        F.col("store_num").isNotNull() & (F.dayofweek("week") == WEDNESDAY)
    ).distinct()
    # A store's last delivery is compared with the week after the latest one of all stores.
    latest = delivered.agg(F.max("week")).scalar()
    following = F.lead("week").over(Window.partitionBy("store_num").orderBy("week"))
    spans = delivered.withColumn("following", following).withColumn("next_week", F.coalesce("following", F.date_add(latest, 7)))
    next_week = F.col("next_week")
    missing = F.floor(F.datediff(next_week, "week") / 7) - 1
    return spans.withColumn("weeks", missing.cast("bigint")).where("weeks > 0").select(
        "store_num", F.date_add("week", 7).alias("first_missing"), F.date_sub(next_week, 7).alias("last_missing"),
        "weeks", F.col("following").isNull().alias("still_missing"),
    )


STORE_DELIVERY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT store_num, {week_sql()} AS week FROM movement),
w AS (SELECT * FROM d WHERE store_num IS NOT NULL AND dayofweek(week) = 3),
calendar AS (SELECT s.store_num, CAST(unnest(generate_series(s.first, (SELECT max(week) FROM w), INTERVAL 7 DAY)) AS DATE) AS week
             FROM (SELECT store_num, min(week) AS first FROM w GROUP BY store_num) s),
missing AS (SELECT c.*, c.week - CAST(7 * row_number() OVER (PARTITION BY c.store_num ORDER BY c.week) AS INTEGER) AS run
            FROM calendar c ANTI JOIN w ON c.store_num = w.store_num AND c.week = w.week)
SELECT store_num, min(week) AS first_missing, max(week) AS last_missing, count(*) AS weeks,
       max(week) = (SELECT max(week) FROM w) AS still_missing
FROM missing GROUP BY store_num, run
"""


def load_reconciliation(movement: DataFrame, wh: Warehouse) -> DataFrame:
    """Per week, the rows and units delivered, loaded, matched to the lookup and joined.

    Loaded and joined rows are counted in the written tables. Every delivered row
    belongs to one week; those without a readable one have a null week. Rows that were
    delivered but not loaded have a label the load does not take.
    """

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("week").agg(F.count(F.lit(1)).alias(name), F.sum("units").alias(f"{name}_units"))

    facts = wh.table(FACT).select(F.col("execution_date").alias("week"), "upc", "units")
    # Only codes and units are needed, so facts shrink to a row per week and code before they meet the lookup.
    per_code = facts.groupBy("week", "upc").agg(F.count(F.lit(1)).alias("rows"), F.sum("units").alias("units"))
    codes = wh.table(PRODUCT_DIM).select(normalize_upc(F.col("upc")).alias("upc"))
    matched = per_code.join(codes, "upc", "left_semi").groupBy("week").agg(F.sum("rows").alias("matched"), F.sum("units").alias("matched_units"))
    transactions = wh.table(PRODUCT_TRANSACTIONS_TABLE).select(F.col("execution_date").alias("week"), "units")
    stages = [
        counted(movement.select(parse_week_label(F.col("week_end_date")).alias("week"), "units"), "delivered"),
        counted(facts, "loaded"), matched, counted(transactions, "joined"),
    ]
    # A table can only hold weeks that were delivered; the null week never gets further.
    account = reduce(lambda a, b: a.join(b, "week", "left"), stages)
    names = ["delivered", "loaded", "matched", "joined"]
    return account.select("week", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names + [f"{n}_units" for n in names]])


def load_reconciliation_sql(start: str, end: str) -> str:
    """Reference SQL over the source tables alone, with the load's rules spelled out."""
    return f"""
WITH {PRODUCT_LOOKUP_CTE}, f AS ({backfill_sql(start, end)}),
codes AS (SELECT upc_n, count(*) AS copies FROM dim WHERE upc_n IS NOT NULL GROUP BY upc_n),
m AS (SELECT {week_sql()} AS week, count(*) AS delivered, sum(units) AS units FROM movement GROUP BY 1),
l AS (SELECT f.execution_date AS week, count(*) AS loaded, sum(f.units) AS units, count(c.copies) AS matched,
             sum(f.units) FILTER (WHERE c.copies > 0) AS matched_units, sum(c.copies) AS joined, sum(f.units * c.copies) AS joined_units
      FROM f LEFT JOIN codes c ON f.upc = c.upc_n GROUP BY 1)
SELECT m.week, m.delivered, coalesce(l.loaded, 0) AS loaded, coalesce(l.matched, 0) AS matched, coalesce(l.joined, 0) AS joined,
       coalesce(m.units, 0) AS delivered_units, coalesce(l.units, 0) AS loaded_units,
       coalesce(l.matched_units, 0) AS matched_units, coalesce(l.joined_units, 0) AS joined_units
FROM m LEFT JOIN l ON m.week = l.week
"""
