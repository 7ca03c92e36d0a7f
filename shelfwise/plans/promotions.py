"""What each promotion sold, and what it took from or brought to the rest of its category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.deliveries import WEDNESDAY
from shelfwise.plans.oracle_sql import DIM_CATEGORY_CTE, SALES_CTE
from shelfwise.plans.sales import product_categories, sales

#: Days before a promotion's first week in which its base weeks lie.
BASE_DAYS = (91, 7)


def promotion_results(movement: DataFrame, products: DataFrame, dumped_at: str | None = None) -> DataFrame:
    """One row per promotion: an unbroken run of promoted weeks of a product in a store.

    ``units`` sold in it stand beside ``base_units``, what as many average base weeks
    would have sold; base weeks are those shortly before in which the store sold the
    product unpromoted. ``other_units`` and ``other_base_units`` say the same of the
    store's other products of the category in the same weeks. Without base weeks both
    are null.

    Sales shrink to a row per store, product and week first. A range window over each
    product's weeks then finds the base, so that promotions are never joined to sales.
    """
    promoted = F.greatest(*[F.coalesce(c, F.lit(0)) == 1 for c in ("feature", "display", "tpr_only")])
    sold = sales(movement).where(F.col("store_num").isNotNull() & F.col("upc").isNotNull() & (F.dayofweek("week") == WEDNESDAY))
    weeks = sold.groupBy("store_num", "upc", "week").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.max(promoted).alias("promoted"))
    weeks = weeks.join(product_categories(products, dumped_at).where("category is not null"), "upc")
    category = F.sum("units").over(Window.partitionBy("store_num", "category", "week"))
    day = F.unix_date("week")
    weeks = weeks.withColumns({"others": category - F.col("units"), "day": day})

    product = Window.partitionBy("store_num", "upc").orderBy("day")
    base = product.rangeBetween(-BASE_DAYS[0], -BASE_DAYS[1])
    plain = ~F.col("promoted")
    weeks = weeks.withColumns({
        "base_weeks": F.count(F.when(plain, 1)).over(base),
        "base": F.sum(F.when(plain, F.col("units"))).over(base),
        "other_base": F.sum(F.when(plain, F.col("others"))).over(base),
    }).where("promoted")
    # Weeks of one run are as many days past their place in the order.
    runs = weeks.withColumn("run", F.col("day") - 7 * F.row_number().over(product)).groupBy("store_num", "upc", "run").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"), F.count(F.lit(1)).alias("weeks"),
        F.sum("units").alias("units"), F.sum("others").alias("other_units"),
        F.min_by(F.struct("base_weeks", "base", "other_base"), "day").alias("b"),
    )

    def expected(total: str):
        return F.when(F.col("b.base_weeks") > 0, F.col("weeks") * (F.col(total).cast("double") / F.col("b.base_weeks")))

    return runs.select(
        "store_num", "upc", "first_week", "last_week", "weeks", "units", "b.base_weeks", expected("b.base").alias("base_units"),
        "other_units", expected("b.other_base").alias("other_base_units"),
    )


PROMOTION_RESULTS_SQL = f"""
WITH {SALES_CTE}, {DIM_CATEGORY_CTE},
s AS (SELECT store_num, upc_n AS upc, category, week, coalesce(units, 0) AS units,
             coalesce(feature = 1, false) OR coalesce(display = 1, false) OR coalesce(tpr_only = 1, false) AS promo
      FROM sales JOIN dim USING (upc_n) WHERE store_num IS NOT NULL AND category IS NOT NULL AND dayofweek(week) = 3),
w AS (SELECT store_num, upc, category, week, sum(units) AS units, bool_or(promo) AS promo FROM s GROUP BY ALL),
c AS (SELECT store_num, category, week, sum(units) AS units FROM s GROUP BY ALL),
o AS (SELECT w.*, c.units - w.units AS others FROM w JOIN c USING (store_num, category, week)),
starts AS (SELECT a.store_num, a.upc, a.week AS first_week FROM o a WHERE a.promo AND NOT EXISTS (
             SELECT 1 FROM o b WHERE b.promo AND b.store_num = a.store_num AND b.upc = a.upc AND b.week = a.week - 7)),
runs AS (SELECT o.*, f.first_week FROM o ASOF JOIN starts f ON o.store_num = f.store_num AND o.upc = f.upc AND o.week >= f.first_week WHERE o.promo),
p AS (SELECT store_num, upc, first_week, max(week) AS last_week, count(*) AS weeks, sum(units) AS units, sum(others) AS other_units
      FROM runs GROUP BY ALL),
b AS (SELECT p.store_num, p.upc, p.first_week, count(*) AS base_weeks, avg(o.units) AS base, avg(o.others) AS other_base
      FROM p JOIN o ON o.store_num = p.store_num AND o.upc = p.upc AND NOT o.promo AND o.week BETWEEN p.first_week - 91 AND p.first_week - 7
      GROUP BY ALL)
SELECT store_num, upc, first_week, last_week, weeks, units, coalesce(base_weeks, 0) AS base_weeks, weeks * base AS base_units,
       other_units, weeks * other_base AS other_base_units
FROM p LEFT JOIN b USING (store_num, upc, first_week)
"""
