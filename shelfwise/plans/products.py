"""Product dump analyses: size conversion, range check, gate, repeated codes and
changes between consecutive dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.codes import normalize_upc
from shelfwise.functions.sizes import size_status, size_to_litres, stored_litres
from shelfwise.operators.quality import expect_between
from shelfwise.plans.oracle_sql import LATEST_DUMP, SIZES_CTE, VERDICTS_CTE, upc_sql
from shelfwise.schemas import PRODUCT_DUMP_COLUMNS

# Bounds of the product size check, in litres (inclusive).
SIZE_MIN_LITRES = 0.0
SIZE_MAX_LITRES = 2.0


def with_litres(products: DataFrame, column: str = "product_size") -> DataFrame:
    """Add ``litres`` (double), ``status`` and ``stored`` (decimal(38,2))."""
    size = F.col(column)
    return (
        products.withColumn("litres", size_to_litres(size))
        .withColumn("status", size_status(size))
        .withColumn("stored", stored_litres(F.col("litres")))
    )


def size_to_litres_rows(products: DataFrame) -> DataFrame:
    """Every product row with its size in litres and the conversion status."""
    return with_litres(products).select("dumped_at", "upc", "product_size", "litres", "status", "stored")


def expect_size_between(products: DataFrame) -> DataFrame:
    """The range check per dump: element, missing and unexpected counts, success."""
    return expect_between(
        with_litres(products), "litres", SIZE_MIN_LITRES, SIZE_MAX_LITRES, group_by=["dumped_at"]
    )


def size_gate(products: DataFrame) -> DataFrame:
    """Per dump: 'unparseable', 'out_of_range' or 'ok', and whether it may load.

    One aggregate over the dumps; unknown units never block a dump.
    """
    d = with_litres(products)
    unexpected = (F.col("litres") < SIZE_MIN_LITRES) | (F.col("litres") > SIZE_MAX_LITRES)
    per_dump = d.groupBy("dumped_at").agg(
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(~F.isnan("litres") & unexpected).alias("unexpected"),
    )
    reason = (
        F.when(F.col("errors") > 0, "unparseable")
        .when(F.col("unexpected") > 0, "out_of_range")
        .otherwise("ok")
    )
    return per_dump.select("dumped_at", (reason == "ok").alias("accepted"), reason.alias("reason"))


def duplicate_product_keys(products: DataFrame) -> DataFrame:
    """Codes occurring more than once within a dump, with their distinct rows and descriptions."""
    full = products.groupBy("dumped_at", *PRODUCT_DUMP_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return (
        full.groupBy("dumped_at", normalize_upc(F.col("upc")).alias("upc"))
        .agg(
            F.sum("c").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"),
            F.array_sort(F.collect_set("description")).alias("descriptions"),
        )
        .where(F.col("copies") >= 2)
    )


DUPLICATE_PRODUCT_KEYS_SQL = f"""
WITH f AS (SELECT dumped_at, upc, description, manufacturer, category, sub_category, product_size,
                  count(*) AS c FROM products GROUP BY ALL)
SELECT dumped_at, {upc_sql()} AS upc, sum(c) AS copies, count(*) AS distinct_rows,
       coalesce(list_sort(list_distinct(list(description) FILTER (WHERE description IS NOT NULL))), []) AS descriptions
FROM f GROUP BY dumped_at, {upc_sql()} HAVING sum(c) >= 2
"""


def product_dump_changes(products: DataFrame) -> DataFrame:
    """Products added, removed or changed between each pair of consecutive dumps.

    Every row takes part in two comparisons: with the dump before its own and
    with the one after. Equal rows of both dumps meet first, then the rows of a
    code; a code differs if one of its rows is in one dump only. Only the list
    of dump times (one row per dump) is ordered on its own.
    """
    order = Window.orderBy("dumped_at")
    dumps = products.select("dumped_at").where("dumped_at is not null").distinct().select(
        "dumped_at", F.lag("dumped_at").over(order).alias("previous"), F.lead("dumped_at").over(order).alias("next")
    )
    sides = F.array(
        F.struct(F.when(F.col("previous").isNotNull(), F.col("dumped_at")).alias("later"), F.lit(True).alias("is_later")),
        F.struct(F.col("next").alias("later"), F.lit(False).alias("is_later")),
    )
    rows = products.join(dumps, "dumped_at").select(F.explode(sides).alias("side"), *PRODUCT_DUMP_COLUMNS)
    rows = rows.select("side.*", *PRODUCT_DUMP_COLUMNS).where("later is not null")
    distinct = rows.groupBy("later", *PRODUCT_DUMP_COLUMNS).agg(
        F.bool_or("is_later").alias("after"), F.bool_or(~F.col("is_later")).alias("before")
    )
    codes = distinct.groupBy("later", "upc").agg(
        F.bool_or("after").alias("after"), F.bool_or("before").alias("before"),
        F.bool_or(F.col("after") != F.col("before")).alias("differs"),
        F.min(F.when(F.col("before"), F.col("description"))).alias("description_before"),
        F.min(F.when(F.col("after"), F.col("description"))).alias("description_after"),
    )
    change = F.when(~F.col("before"), "added").when(~F.col("after"), "removed").otherwise("changed")
    return codes.where("differs").select(
        F.col("later").alias("dumped_at"), "upc", change.alias("change"), "description_before", "description_after"
    )


SIZE_TO_LITRES_SQL = f"""
WITH {SIZES_CTE}
SELECT dumped_at, upc, product_size, litres, status,
       TRY_CAST(CAST(litres AS VARCHAR) AS DECIMAL(38,2)) AS stored
FROM sizes
"""

EXPECT_SIZE_BETWEEN_SQL = f"""
WITH {SIZES_CTE}
SELECT dumped_at, count(*) AS element_count,
       count(*) FILTER (WHERE litres IS NULL OR isnan(litres)) AS missing_count,
       count(*) FILTER (WHERE litres < 0 OR litres > 2) AS unexpected_count,
       count(*) FILTER (WHERE litres < 0 OR litres > 2) = 0 AS success
FROM sizes GROUP BY dumped_at
"""

SIZE_QUALITY_GATE_SQL = f"""
WITH {SIZES_CTE},
v AS (SELECT dumped_at,
             CASE WHEN count(*) FILTER (WHERE status = 'error') > 0 THEN 'unparseable'
                  WHEN count(*) FILTER (WHERE litres < 0 OR litres > 2) > 0 THEN 'out_of_range'
                  ELSE 'ok' END AS reason
      FROM sizes GROUP BY dumped_at)
SELECT dumped_at, reason = 'ok' AS accepted, reason FROM v
"""

# The lookup after each run: the rows of the last accepted dump so far.
PRODUCT_DIMENSION_REFRESH_SQL = f"""
WITH {SIZES_CTE}, {VERDICTS_CTE},
runs AS (SELECT dumped_at AS run, accepted,
                max(CASE WHEN accepted THEN dumped_at END) OVER (ORDER BY dumped_at
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS source
         FROM verdicts)
SELECT r.run AS run_dumped_at, r.accepted AS run_accepted, {upc_sql('s.upc')} AS upc,
       s.description AS description, s.manufacturer AS manufacturer,
       s.category AS category, s.sub_category AS sub_category,
       TRY_CAST(CAST(s.litres AS VARCHAR) AS DECIMAL(38,2)) AS product_size
FROM runs r JOIN sizes s ON s.dumped_at = r.source
"""

PRODUCT_DUMP_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM products),
s AS (SELECT dumped_at, upc,
             list_sort(list((description, manufacturer, category, sub_category, product_size))) AS value,
             min(description) AS description
      FROM d GROUP BY dumped_at, upc),
p AS (SELECT dumped_at AS after, lag(dumped_at) OVER (ORDER BY dumped_at) AS before
      FROM (SELECT DISTINCT dumped_at FROM products)),
a AS (SELECT p.after AS pair, s.* FROM p JOIN s ON s.dumped_at = p.after WHERE p.before IS NOT NULL),
b AS (SELECT p.after AS pair, s.* FROM p JOIN s ON s.dumped_at = p.before WHERE p.before IS NOT NULL)
SELECT coalesce(a.pair, b.pair) AS dumped_at, coalesce(a.upc, b.upc) AS upc,
       CASE WHEN b.pair IS NULL THEN 'added' WHEN a.pair IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.description AS description_before, a.description AS description_after
FROM a FULL JOIN b ON a.pair = b.pair AND a.upc IS NOT DISTINCT FROM b.upc
WHERE a.pair IS NULL OR b.pair IS NULL OR a.value <> b.value
"""

PREVIEW_ROWS_SQL = f"""
SELECT upc, description, manufacturer, category, sub_category, product_size FROM products
WHERE dumped_at = {LATEST_DUMP}
ORDER BY upc NULLS FIRST, description NULLS FIRST, manufacturer NULLS FIRST, category NULLS FIRST,
         sub_category NULLS FIRST, product_size NULLS FIRST
LIMIT 10
"""
