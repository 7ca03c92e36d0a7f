"""Total sales by month, store segment and product category, with all subtotals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.oracle_sql import DIM_CATEGORY_CTE, SALES_CTE
from shelfwise.plans.sales import product_categories, sales, store_segments

DIMENSIONS = ["month", "segment", "category"]


KEYS = [f"by_{d}" for d in DIMENSIONS] + DIMENSIONS


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("sales", "units", "spend")]


def _cube(rows: DataFrame, counted: str, fixed: str, name: str) -> DataFrame:
    """Sums per subset of the dimensions, and how many values of ``counted`` have a sale there.

    ``fixed`` is the dimension of which each value of ``counted`` has one. The first
    aggregate has a row per value for each subset of the other two, so that counting rows
    counts different values, with ``fixed`` or over all of it.
    """
    a, b = others = [d for d in DIMENSIONS if d != fixed]
    # grouping() tells a subtotal from an unknown segment or category, which is null too.
    flags = [(F.grouping(d) == 0).alias(f"by_{d}") for d in others]
    sets = [[*s, fixed, counted] for s in ([], [a], [b], [a, b])]
    per_value = rows.groupingSets(sets, *others, fixed, counted).agg(*flags, *_sums())
    keys = [f"by_{a}", f"by_{b}", a, b]
    return per_value.groupingSets([keys, [*keys, fixed]], *keys, fixed).agg(
        (F.grouping(fixed) == 0).alias(f"by_{fixed}"), F.count(counted).alias(name), *_sums()
    )


def sales_cube(movement: DataFrame, products: DataFrame, stores: DataFrame, dumped_at: str | None = None) -> DataFrame:
    """Sales, units, spend, selling stores and sold products for each of the eight subsets of the dimensions.

    ``by_month``, ``by_segment`` and ``by_category`` name the subset; columns outside
    it are null. Sales of unknown stores or products count under a null segment or category.
    """
    week = sales(movement).where(F.col("week").isNotNull())
    cells = week.groupBy(F.trunc("week", "month").alias("month"), "store_num", "upc").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("units").alias("units"), F.sum("spend").alias("spend")
    )
    segments = store_segments(stores).withColumnRenamed("store_id", "store_num")
    known = cells.join(segments, "store_num", "left").join(product_categories(products, dumped_at), "upc", "left")
    by_store = known.groupBy(*DIMENSIONS, "store_num").agg(*_sums())
    by_product = known.groupBy(*DIMENSIONS, "upc").agg(*_sums())
    s, p = _cube(by_store, "store_num", "segment", "stores").alias("s"), _cube(by_product, "upc", "category", "products").alias("p")
    same = reduce(lambda a, b: a & b, [F.col(f"s.{k}").eqNullSafe(F.col(f"p.{k}")) for k in KEYS])
    return s.join(p, same).select(
        *[F.col(f"s.{k}").alias(k) for k in KEYS], "s.sales", "s.units", F.col("s.spend").cast("decimal(38,2)").alias("spend"), "stores", "products"
    )


SALES_CUBE_SQL = f"""
WITH {SALES_CTE}, {DIM_CATEGORY_CTE},
seg AS (SELECT store_id, min(upper(regexp_replace(seg_value_name, '^\\s+|\\s+$', '', 'g'))) AS segment
        FROM stores GROUP BY store_id),
s AS (SELECT CAST(date_trunc('month', week) AS DATE) AS month, g.segment, d.category, store_num, s.upc_n, units, spend
      FROM sales s LEFT JOIN seg g ON s.store_num = g.store_id LEFT JOIN dim d ON s.upc_n = d.upc_n
      WHERE week IS NOT NULL)
SELECT grouping(month) = 0 AS by_month, grouping(segment) = 0 AS by_segment, grouping(category) = 0 AS by_category,
       month, segment, category, count(*) AS sales, sum(units) AS units, sum(spend) AS spend,
       count(DISTINCT store_num) AS stores, count(DISTINCT upc_n) AS products
FROM s GROUP BY CUBE (month, segment, category)
"""
