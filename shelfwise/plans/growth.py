"""Growth of sales between years: over comparable stores, by driver, and prices on like-for-like products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.oracle_sql import DIM_CATEGORY_CTE, SALES_CTE
from shelfwise.plans.sales import product_categories, sales

#: A year of whole weeks, so that Wednesdays are compared with Wednesdays.
YEAR_DAYS = 364


def comparable_store_growth(movement: DataFrame) -> DataFrame:
    """Per week, units and spend of the stores that sold in it and a year before, and the growth of spend.

    The set of compared stores is chosen anew for every week, so that openings and
    closures count in neither year.
    """
    s = sales(movement).where(F.col("week").isNotNull() & F.col("store_num").isNotNull())
    totals = s.groupBy("week", "store_num").agg(F.sum("units").alias("units"), F.sum("spend").alias("spend"))
    # A store has one row a week, so the year before is looked up among few rows, and sales are read once.
    year_before = Window.partitionBy("store_num").orderBy(F.unix_date("week")).rangeBetween(-YEAR_DAYS, -YEAR_DAYS)
    both = totals.withColumn("prev", F.first(F.struct("units", "spend")).over(year_before)).where("prev is not null")
    both = both.withColumns({"prev_units": F.col("prev.units"), "prev_spend": F.col("prev.spend")})
    names = ["units", "prev_units", "spend", "prev_spend"]
    per_week = both.groupBy("week").agg(F.count(F.lit(1)).alias("stores"), *[F.sum(c).alias(c) for c in names])
    growth = F.when(F.col("prev_spend") != 0, F.col("spend").cast("double") / F.col("prev_spend").cast("double") - 1)
    money = {c: F.col(c).cast("decimal(38,2)") for c in ("spend", "prev_spend")}
    return per_week.withColumns(money).select("week", "stores", *names, growth.alias("growth"))


COMPARABLE_STORE_GROWTH_SQL = f"""
WITH {SALES_CTE},
sold AS (SELECT * FROM sales WHERE week IS NOT NULL AND store_num IS NOT NULL),
both_years AS (SELECT DISTINCT a.week, a.store_num FROM sold a WHERE EXISTS
               (SELECT 1 FROM sold b WHERE b.store_num = a.store_num AND b.week = a.week - 364)),
now AS (SELECT c.week, count(DISTINCT c.store_num) AS stores, sum(s.units) AS units, sum(s.spend) AS spend
        FROM both_years c JOIN sold s ON s.store_num = c.store_num AND s.week = c.week GROUP BY c.week),
prev AS (SELECT c.week, sum(s.units) AS units, sum(s.spend) AS spend
         FROM both_years c JOIN sold s ON s.store_num = c.store_num AND s.week = c.week - 364 GROUP BY c.week)
SELECT week, now.stores, now.units, prev.units AS prev_units, now.spend, prev.spend AS prev_spend,
       CASE WHEN prev.spend <> 0 THEN CAST(now.spend AS DOUBLE) / CAST(prev.spend AS DOUBLE) - 1 END AS growth
FROM now JOIN prev USING (week)
"""


def spend_change_drivers(movement: DataFrame, products: DataFrame, year: int, dumped_at: str | None = None) -> DataFrame:
    """Each category's spend in ``year`` - 1 and ``year``, explained by new and lost products, volume, mix and price.

    Products sold in both years with positive units and spend are *kept*: their
    later spend is their earlier one times ``volume`` (more units), ``mix`` (dearer
    products) and ``price``. Unknown codes form the null category. Each product is one row
    before categories are attached, whatever its number of sales.
    """
    old, new = year - 1, year
    s = sales(movement).where(F.year("week").isin(old, new) & F.col("upc").isNotNull())
    sums = []
    for name, y in (("0", old), ("1", new)):
        own = F.year("week") == y
        sums.append(F.count_if(own).alias(f"n{name}"))
        sums += [F.coalesce(F.sum(F.when(own, F.col(c))), F.lit(0)).alias(f"{c[0]}{name}") for c in ("units", "spend")]
    per_upc = s.groupBy("upc").agg(*sums)
    kept = F.expr("u0 > 0 and s0 > 0 and u1 > 0 and s1 > 0")

    def total(value: str, where=F.lit(True)) -> Column:
        return F.coalesce(F.sum(F.when(where, F.expr(value))), F.lit(0))

    per_category = per_upc.join(product_categories(products, dumped_at), "upc", "left").groupBy("category").agg(
        total("s0").alias(f"spend_{old}"), total("s1").alias(f"spend_{new}"),
        total("s1", F.col("n0") == 0).alias("new_spend"), total("s0", F.col("n1") == 0).alias("lost_spend"),
        total("s0", kept).alias(f"kept_{old}"), total("s1", kept).alias(f"kept_{new}"),
        F.sum(F.when(kept, F.col("u0"))).alias("units_0"), F.sum(F.when(kept, F.col("u1"))).alias("units_1"),
        F.sum(F.when(kept, F.expr("double(u1) * double(s0) / double(u0)"))).alias("expected"),
    )
    volume = F.col("units_1").cast("double") / F.col("units_0")
    money = [f"spend_{old}", f"spend_{new}", "new_spend", "lost_spend", f"kept_{old}", f"kept_{new}"]
    return per_category.select(
        "category", *[F.col(c).cast("decimal(38,2)").alias(c) for c in money], volume.alias("volume"),
        (F.col("expected") / F.expr(f"nullif(double(kept_{old}), 0)") / volume).alias("mix"),
        (F.col(f"kept_{new}").cast("double") / F.col("expected")).alias("price"),
    )


SPEND_CHANGE_DRIVERS_SQL = f"""
WITH {SALES_CTE}, {DIM_CATEGORY_CTE},
y AS (SELECT upc_n, year(week) AS y, coalesce(sum(units), 0) AS u, coalesce(sum(spend), 0) AS s
      FROM sales WHERE year(week) IN (2010, 2011) AND upc_n IS NOT NULL GROUP BY ALL),
p AS (SELECT upc_n, a.u AS u0, a.s AS s0, b.u AS u1, b.s AS s1
      FROM (SELECT * FROM y WHERE y = 2010) a FULL JOIN (SELECT * FROM y WHERE y = 2011) b USING (upc_n)),
k AS (SELECT p.*, d.category, coalesce(u0 > 0 AND s0 > 0 AND u1 > 0 AND s1 > 0, false) AS kept FROM p LEFT JOIN dim d USING (upc_n)),
c AS (SELECT category, coalesce(sum(s0), 0) AS spend_2010, coalesce(sum(s1), 0) AS spend_2011,
             coalesce(sum(s1) FILTER (WHERE s0 IS NULL), 0) AS new_spend, coalesce(sum(s0) FILTER (WHERE s1 IS NULL), 0) AS lost_spend,
             coalesce(sum(s0) FILTER (WHERE kept), 0) AS kept_2010, coalesce(sum(s1) FILTER (WHERE kept), 0) AS kept_2011,
             CAST(sum(u1) FILTER (WHERE kept) AS DOUBLE) / sum(u0) FILTER (WHERE kept) AS volume,
             sum(CAST(u1 AS DOUBLE) * CAST(s0 AS DOUBLE) / u0) FILTER (WHERE kept) AS e
      FROM k GROUP BY category)
SELECT * EXCLUDE (e), e / CAST(kept_2010 AS DOUBLE) / volume AS mix, CAST(kept_2011 AS DOUBLE) / e AS price FROM c
"""


def category_price_index(movement: DataFrame, products: DataFrame, dumped_at: str | None = None) -> DataFrame:
    """Monthly price index per category over products that sold in both compared months.

    Every pair of a category's months is compared on the products they share, each
    weighted by its mean share of their spend (a Toernqvist index); a month's index is the
    geometric mean of its comparisons with the first month by way of every month. Such an
    index does not drift when products come, go or are promoted for a while.
    """
    s = sales(movement).where(F.col("week").isNotNull() & F.col("upc").isNotNull() & F.col("units").isNotNull() & F.col("spend").isNotNull())
    cells = s.groupBy("upc", F.trunc("week", "month").alias("month")).agg(F.sum("units").alias("q"), F.sum("spend").cast("double").alias("v"))
    cells = cells.where("q > 0 and v > 0").join(product_categories(products, dumped_at).where("category is not null"), "upc")
    # A product has one row a month, so its months are paired within a row, and sales are read once.
    sold = F.collect_list(F.struct("month", "v", F.log(F.col("v") / F.col("q")).alias("p"))).alias("sold")
    pairs = cells.groupBy("category", "upc").agg(sold).select("category", "sold", F.explode("sold").alias("a"))
    pairs = pairs.select("category", "a", F.explode("sold").alias("b"))
    change = F.col("b.p") - F.col("a.p")
    # The mean share needs both months' totals, which are known once the products are summed.
    logs = pairs.groupBy("category", F.col("a.month").alias("from"), F.col("b.month").alias("to")).agg(
        (F.sum(F.col("a.v") * change) / F.sum("a.v") / 2 + F.sum(F.col("b.v") * change) / F.sum("b.v") / 2).alias("log"),
        F.count(F.lit(1)).alias("products"),
    )
    # From here on a category has at most one row per pair of months.
    logs = logs.withColumn("first", F.min("from").over(Window.partitionBy("category")))
    # The way from the first month to "from" is the way back with the other sign; null if they share no product.
    back = F.max(F.when(F.col("to") == F.col("first"), F.col("log"))).over(Window.partitionBy("category", "from"))
    return logs.withColumn("back", back).groupBy("category", F.col("to").alias("month")).agg(
        F.max(F.when(F.col("from") == F.col("to"), F.col("products"))).alias("products"),
        F.exp(F.avg(F.col("log") - F.col("back"))).alias("price_index"),
    )


CATEGORY_PRICE_INDEX_SQL = f"""
WITH {SALES_CTE}, {DIM_CATEGORY_CTE},
c AS (SELECT d.category, s.upc_n AS upc, CAST(date_trunc('month', week) AS DATE) AS month, sum(units) AS q, CAST(sum(spend) AS DOUBLE) AS v
      FROM sales s JOIN dim d ON s.upc_n = d.upc_n
      WHERE week IS NOT NULL AND units IS NOT NULL AND spend IS NOT NULL AND d.category IS NOT NULL GROUP BY ALL HAVING q > 0 AND v > 0),
pair AS (SELECT a.category, a.upc, a.month AS ma, b.month AS mb, ln((b.v / b.q) / (a.v / a.q)) AS r,
                a.v / sum(a.v) OVER w AS wa, b.v / sum(b.v) OVER w AS wb
         FROM c a JOIN c b USING (category, upc) WINDOW w AS (PARTITION BY a.category, a.month, b.month)),
p AS (SELECT category, ma, mb, exp(sum((wa + wb) / 2 * r)) AS p FROM pair GROUP BY ALL),
n AS (SELECT category, month, count(*) AS products, min(min(month)) OVER (PARTITION BY category) AS f FROM c GROUP BY category, month)
SELECT n.category, n.month, n.products,
       (SELECT exp(avg(ln(x.p * y.p))) FROM p x JOIN p y ON x.category = y.category AND x.mb = y.ma
        WHERE x.category = n.category AND x.ma = n.f AND y.mb = n.month) AS price_index
FROM n
"""
