"""Products that a store could add to its assortment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date
from shelfwise.plans.oracle_sql import LATEST_DUMP, SALES_CTE, upc_sql
from shelfwise.plans.sales import product_categories, sales, store_segments


def assortment_gaps(
    movement: DataFrame, products: DataFrame, stores: DataFrame, first_week: str | dt.date, last_week: str | dt.date, dumped_at: str | None = None
) -> DataFrame:
    """Products that at least half of a segment's active stores sold in the period, per active store that did not.

    ``carrying`` of the segment's ``stores`` sell the product, ``mean_units`` each on
    average. A product must still be in the product dump. Only the products common in a
    segment are set against its stores, each at most once per store.
    """
    period = F.col("week").between(F.lit(as_date(first_week)), F.lit(as_date(last_week)))
    sold = sales(movement).where(period & F.col("upc").isNotNull() & F.col("store_num").isNotNull())
    segments = store_segments(stores).where("segment is not null").withColumnRenamed("store_id", "store_num")
    carried = sold.groupBy("store_num", "upc").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")).join(segments, "store_num")
    active = carried.select("store_num", "segment").distinct()
    sizes = active.groupBy("segment").agg(F.count(F.lit(1)).alias("stores"))
    common = (
        carried.groupBy("segment", "upc").agg(F.count(F.lit(1)).alias("carrying"), F.sum("units").alias("units"))
        .join(sizes, "segment").where("2 * carrying >= stores")
        .join(product_categories(products, dumped_at).select("upc"), "upc", "left_semi")
    )
    wanted = active.join(common, "segment")
    return wanted.join(carried.select("store_num", "upc"), ["store_num", "upc"], "left_anti").select(
        "store_num", "upc", "segment", "carrying", "stores", (F.col("units").cast("double") / F.col("carrying")).alias("mean_units")
    )


ASSORTMENT_GAPS_SQL = f"""
WITH {SALES_CTE},
seg AS (SELECT store_id AS store_num, min(upper(regexp_replace(seg_value_name, '^\\s+|\\s+$', '', 'g'))) AS segment
        FROM stores GROUP BY store_id HAVING segment IS NOT NULL),
s AS (SELECT store_num, segment, upc_n AS upc, units FROM sales JOIN seg USING (store_num)
      WHERE week BETWEEN DATE '2011-10-12' AND DATE '2012-01-04' AND upc_n IS NOT NULL),
known AS (SELECT DISTINCT {upc_sql()} AS upc FROM products WHERE dumped_at = {LATEST_DUMP}),
c AS (SELECT segment, upc, count(DISTINCT store_num) AS carrying, coalesce(sum(units), 0) AS units FROM s GROUP BY ALL),
n AS (SELECT segment, count(DISTINCT store_num) AS stores FROM s GROUP BY segment)
SELECT a.store_num, c.upc, segment, c.carrying, n.stores, c.units / CAST(c.carrying AS DOUBLE) AS mean_units
FROM (SELECT DISTINCT store_num, segment FROM s) a JOIN c USING (segment) JOIN n USING (segment)
WHERE c.carrying >= n.stores / 2.0 AND c.upc IN (SELECT upc FROM known)
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.store_num = a.store_num AND s.upc = c.upc)
"""
