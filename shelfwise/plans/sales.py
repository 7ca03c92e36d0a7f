"""Weekly sales analyses over delivered sales rows.

Shared rules:

* A *sale* is a distinct delivered row, ignoring the delivery columns
  (:func:`shelfwise.operators.dedup.distinct_sales`).
* ``week`` is the week label read leniently
  (:func:`shelfwise.functions.dates.parse_week_label`).
* ``upc`` is normalised (:func:`shelfwise.functions.codes.normalize_upc`).
* A product's category comes from one product dump; a code's category is the
  smallest non-null category among its rows, so repeated codes never multiply
  sales.

Every analysis that attaches product or store attributes first aggregates
sales to one row per (week, code) or (code, kind) and only then joins. The
join input is then bounded by the number of products per week rather than the
number of sales rows, and the one product that carries a large share of all
rows arrives at the join as a handful of pre-aggregated rows instead of a skewed
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.codes import normalize_upc
from shelfwise.functions.dates import parse_week_label, quarantine_reason, week_label_kind
from shelfwise.operators.dedup import distinct_sales, first_deliveries
from shelfwise.plans.oracle_sql import DIM_CATEGORY_CTE, SALES_CTE, upc_sql, week_sql


def sales(movement: DataFrame) -> DataFrame:
    """Distinct sales with ``week`` (lenient) and ``upc`` normalised.

    ``movement`` is either delivered rows or a sales table written by
    :func:`materialize_sales` (recognised by its ``week`` column and the
    absence of delivery columns), which is returned as it is.
    """
    if "week" in movement.columns and "received_at" not in movement.columns:
        return movement
    return (
        distinct_sales(movement)
        .withColumn("week", parse_week_label(F.col("week_end_date")))
        .withColumn("upc", normalize_upc(F.col("upc")))
    )


def materialize_sales(spark, movement: DataFrame, path: str) -> DataFrame:
    """Write the distinct sales once, partitioned by week, and return them.

    Every analysis here starts from distinct sales, a shuffle of all delivered
    rows on every sale column. On a large deployment that shuffle is paid
    once per load by writing the sales table, and the analyses are pointed at
    it instead of at the deliveries: they then skip de-duplication and prune
    week partitions when filtered by week. Rows whose week label cannot be
    read land in the partition ``week=__HIVE_DEFAULT_PARTITION__`` (null week).
    """
    sales(movement).hint("rebalance", "week").write.mode("overwrite").partitionBy("week").parquet(path)
    return spark.read.parquet(path)


def dump_rows(products: DataFrame, dumped_at: str | None = None) -> DataFrame:
    """Rows of one product dump; ``dumped_at`` as 'yyyy-MM-dd HH:mm[:ss]' in the
    session time zone, or the latest dump when None."""
    if dumped_at is not None:
        return products.where(F.col("dumped_at") == F.to_timestamp(F.lit(dumped_at)))
    return products.where(F.col("dumped_at") == products.agg(F.max("dumped_at")).scalar())


def product_categories(products: DataFrame, dumped_at: str | None = None) -> DataFrame:
    """One row per normalised code of a dump: (upc, category)."""
    return (
        dump_rows(products, dumped_at)
        .select(normalize_upc(F.col("upc")).alias("upc"), "category")
        .groupBy("upc")
        .agg(F.min("category").alias("category"))
    )


def _sum_or_null(c: str) -> Column:
    return F.sum(c).alias(c)


# --------------------------------------------------------------------------
# Per store, per product


def weekly_store_totals(movement: DataFrame) -> DataFrame:
    """Per week and store: sales, units, visits and spend (sums ignore nulls)."""
    s = sales(movement).where(F.col("week").isNotNull() & F.col("store_num").isNotNull())
    return s.groupBy("week", "store_num").agg(
        F.count(F.lit(1)).alias("sales"), _sum_or_null("units"), _sum_or_null("visits"),
        _sum_or_null("spend"),
    )


WEEKLY_STORE_TOTALS_SQL = f"""
WITH {SALES_CTE}
SELECT week, store_num, count(*) AS sales, sum(units) AS units, sum(visits) AS visits,
       sum(spend) AS spend
FROM sales WHERE week IS NOT NULL AND store_num IS NOT NULL
GROUP BY week, store_num
"""


def weekly_product_totals(movement: DataFrame) -> DataFrame:
    """Per week and product: units, spend and the number of stores selling it."""
    s = sales(movement).where(F.col("week").isNotNull() & F.col("upc").isNotNull())
    return s.groupBy("week", "upc").agg(
        _sum_or_null("units"), _sum_or_null("spend"),
        F.count_distinct("store_num").alias("stores"),
    )


WEEKLY_PRODUCT_TOTALS_SQL = f"""
WITH {SALES_CTE}
SELECT week, upc_n AS upc, sum(units) AS units, sum(spend) AS spend,
       count(DISTINCT store_num) AS stores
FROM sales WHERE week IS NOT NULL AND upc_n IS NOT NULL
GROUP BY week, upc_n
"""


def _weekly_product_sales(movement: DataFrame) -> DataFrame:
    """Pre-aggregate: per week and code, sales count, units and spend."""
    s = sales(movement).where(F.col("week").isNotNull() & F.col("upc").isNotNull())
    return s.groupBy("week", "upc").agg(
        F.count(F.lit(1)).alias("sales"), _sum_or_null("units"), _sum_or_null("spend")
    )


def weekly_category_sales(movement: DataFrame, products: DataFrame, dumped_at: str | None = None) -> DataFrame:
    """Per week and category: sales, units and spend; unknown codes in category null."""
    per_product = _weekly_product_sales(movement)
    dim = product_categories(products, dumped_at)
    return (
        per_product.join(dim, "upc", "left")
        .groupBy("week", "category")
        .agg(F.sum("sales").alias("sales"), _sum_or_null("units"), _sum_or_null("spend"))
    )


WEEKLY_CATEGORY_SALES_SQL = f"""
WITH {SALES_CTE}, {DIM_CATEGORY_CTE}
SELECT s.week, d.category, count(*) AS sales, sum(s.units) AS units, sum(s.spend) AS spend
FROM sales s LEFT JOIN dim d ON s.upc_n = d.upc_n
WHERE s.week IS NOT NULL AND s.upc_n IS NOT NULL
GROUP BY s.week, d.category
"""


def category_share_weekly(movement: DataFrame, products: DataFrame, dumped_at: str | None = None) -> DataFrame:
    """Each product's share of its category's weekly units (known products only)."""
    per_product = _weekly_product_sales(movement).select("week", "upc", "units")
    dim = product_categories(products, dumped_at)
    j = per_product.join(dim, "upc", "inner")
    # Category totals come from an aggregate joined back (null-safe on the
    # category), so a large category is never gathered in one window partition.
    totals = j.groupBy("week", "category").agg(F.sum("units").alias("category_units"))
    t = totals.alias("t")
    joined = j.alias("j").join(
        t, (F.col("j.week") == F.col("t.week")) & F.col("j.category").eqNullSafe(F.col("t.category"))
    )
    return joined.select(
        F.col("j.week").alias("week"), F.col("j.category").alias("category"), "upc", "units", "category_units"
    ).withColumn(
        "share",
        F.when(F.col("category_units") != 0, F.col("units").cast("double") / F.col("category_units")),
    )


CATEGORY_SHARE_WEEKLY_SQL = f"""
WITH {SALES_CTE}, {DIM_CATEGORY_CTE},
per AS (
  SELECT s.week, d.category, s.upc_n AS upc, sum(s.units) AS units
  FROM sales s JOIN dim d ON s.upc_n = d.upc_n
  WHERE s.week IS NOT NULL AND s.upc_n IS NOT NULL
  GROUP BY s.week, d.category, s.upc_n)
SELECT week, category, upc, units, category_units,
       CASE WHEN category_units <> 0 THEN CAST(units AS DOUBLE) / category_units END AS share
FROM (SELECT *, sum(units) OVER (PARTITION BY week, category) AS category_units FROM per)
"""


def store_segments(stores: DataFrame) -> DataFrame:
    """Store id -> segment (trimmed, upper case; the smallest when an id repeats)."""
    seg = F.upper(F.regexp_replace(F.col("seg_value_name"), r"^\s+|\s+$", ""))
    return stores.select(F.col("store_id"), seg.alias("segment")).groupBy("store_id").agg(
        F.min("segment").alias("segment")
    )


def segment_weekly_sales(movement: DataFrame, stores: DataFrame) -> DataFrame:
    """Per week and store segment: stores with sales, sales, units and spend."""
    s = sales(movement).where(F.col("week").isNotNull() & F.col("store_num").isNotNull())
    per_store = s.groupBy("week", "store_num").agg(
        F.count(F.lit(1)).alias("sales"), _sum_or_null("units"), _sum_or_null("spend")
    )
    seg = store_segments(stores)
    # One row per (week, store) before and after the join (segments are one
    # row per store id), so counting rows counts stores without a distinct.
    return (
        per_store.join(seg, per_store.store_num == seg.store_id, "left")
        .groupBy("week", "segment")
        .agg(
            F.count(F.lit(1)).alias("stores"), F.sum("sales").alias("sales"),
            _sum_or_null("units"), _sum_or_null("spend"),
        )
    )


SEGMENT_WEEKLY_SALES_SQL = f"""
WITH {SALES_CTE},
seg AS (SELECT store_id, min(upper(regexp_replace(seg_value_name, '^\\s+|\\s+$', '', 'g'))) AS segment
        FROM stores GROUP BY store_id)
SELECT s.week, g.segment, count(DISTINCT s.store_num) AS stores, count(*) AS sales,
       sum(s.units) AS units, sum(s.spend) AS spend
FROM sales s LEFT JOIN seg g ON s.store_num = g.store_id
WHERE s.week IS NOT NULL AND s.store_num IS NOT NULL
GROUP BY s.week, g.segment
"""


def store_attributes(stores: DataFrame) -> DataFrame:
    """Store id -> segment, sales area and parking spaces (each the smallest when an id repeats)."""
    seg = F.upper(F.regexp_replace(F.col("seg_value_name"), r"^\s+|\s+$", ""))
    return stores.groupBy("store_id").agg(
        F.min(seg).alias("segment"), F.min("sales_area_size_num").alias("sales_area"),
        F.min("parking_space_qty").alias("parking_spaces"),
    )


def store_sales_density(movement: DataFrame, stores: DataFrame) -> DataFrame:
    """Per week and store segment: weekly spend per square foot of sales area and per parking space.

    Each ratio pools the stores of the segment that have both a spend and a
    positive area (or parking count): their spend over their total area. Sales
    are summed per (week, store) before the store lookup is joined, so the join
    sees one row per store and week however unevenly sales spread over stores.
    """
    s = sales(movement).where(F.col("week").isNotNull() & F.col("store_num").isNotNull())
    per_store = s.groupBy("week", "store_num").agg(_sum_or_null("spend"))
    attrs = store_attributes(stores)
    j = per_store.join(attrs, per_store.store_num == attrs.store_id, "left")
    has_area = (F.col("sales_area") > 0) & F.col("spend").isNotNull()
    has_parking = (F.col("parking_spaces") > 0) & F.col("spend").isNotNull()
    g = j.groupBy("week", "segment").agg(
        F.count(F.lit(1)).alias("stores"), _sum_or_null("spend"),
        F.sum(F.when(has_area, F.col("sales_area"))).alias("sales_area"),
        F.sum(F.when(has_area, F.col("spend"))).alias("_area_spend"),
        F.sum(F.when(has_parking, F.col("parking_spaces"))).alias("parking_spaces"),
        F.sum(F.when(has_parking, F.col("spend"))).alias("_parking_spend"),
    )
    return g.select(
        "week", "segment", "stores", "spend", "sales_area",
        (F.col("_area_spend").cast("double") / F.col("sales_area")).alias("spend_per_sq_ft"),
        "parking_spaces",
        (F.col("_parking_spend").cast("double") / F.col("parking_spaces").cast("double")).alias(
            "spend_per_parking_space"
        ),
    )


STORE_SALES_DENSITY_SQL = f"""
WITH {SALES_CTE},
st AS (SELECT store_id, min(upper(regexp_replace(seg_value_name, '^\\s+|\\s+$', '', 'g'))) AS segment,
              min(sales_area_size_num) AS sales_area, min(parking_space_qty) AS parking_spaces
       FROM stores GROUP BY store_id),
ps AS (SELECT week, store_num, sum(spend) AS spend FROM sales
       WHERE week IS NOT NULL AND store_num IS NOT NULL GROUP BY week, store_num),
j AS (SELECT p.*, t.segment, t.sales_area, t.parking_spaces,
             t.sales_area > 0 AND p.spend IS NOT NULL AS has_area,
             t.parking_spaces > 0 AND p.spend IS NOT NULL AS has_parking
      FROM ps p LEFT JOIN st t ON p.store_num = t.store_id)
SELECT week, segment, count(*) AS stores, sum(spend) AS spend,
       sum(sales_area) FILTER (WHERE has_area) AS sales_area,
       CAST(sum(spend) FILTER (WHERE has_area) AS DOUBLE) / sum(sales_area) FILTER (WHERE has_area) AS spend_per_sq_ft,
       sum(parking_spaces) FILTER (WHERE has_parking) AS parking_spaces,
       CAST(sum(spend) FILTER (WHERE has_parking) AS DOUBLE)
         / CAST(sum(parking_spaces) FILTER (WHERE has_parking) AS DOUBLE) AS spend_per_parking_space
FROM j GROUP BY week, segment
"""


# --------------------------------------------------------------------------
# Prices and promotions


def promo_kind() -> Column:
    """'feature', 'display', 'tpr_only' or 'none' (first flag set wins; null is 0)."""
    return (
        F.when(F.col("feature") == 1, "feature")
        .when(F.col("display") == 1, "display")
        .when(F.col("tpr_only") == 1, "tpr_only")
        .otherwise("none")
    )


def promo_lift_by_category(movement: DataFrame, products: DataFrame, dumped_at: str | None = None) -> DataFrame:
    """Average units per sale under each promotion kind, and its lift over 'none'."""
    s = sales(movement).where(F.col("upc").isNotNull() & F.col("units").isNotNull())
    per_product = s.groupBy("upc", promo_kind().alias("kind")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("units").alias("units")
    )
    dim = product_categories(products, dumped_at)
    per_cat = (
        per_product.join(dim, "upc", "inner")
        .groupBy("category", "kind")
        .agg(F.sum("n").alias("sales"), F.sum("units").alias("units"))
        .withColumn("avg_units", F.col("units").cast("double") / F.col("sales"))
    )
    base = F.max(F.when(F.col("kind") == "none", F.col("avg_units"))).over(Window.partitionBy("category"))
    return per_cat.select(
        "category", "kind", "sales", "avg_units",
        F.when(base != 0, F.col("avg_units") / base).alias("lift"),
    )


PROMO_LIFT_BY_CATEGORY_SQL = f"""
WITH {SALES_CTE}, {DIM_CATEGORY_CTE},
k AS (
  SELECT d.category,
         CASE WHEN s.feature = 1 THEN 'feature' WHEN s.display = 1 THEN 'display'
              WHEN s.tpr_only = 1 THEN 'tpr_only' ELSE 'none' END AS kind,
         s.units
  FROM sales s JOIN dim d ON s.upc_n = d.upc_n
  WHERE s.upc_n IS NOT NULL AND s.units IS NOT NULL),
a AS (SELECT category, kind, count(*) AS sales, avg(units) AS avg_units FROM k GROUP BY ALL)
SELECT category, kind, sales, avg_units,
       CASE WHEN b <> 0 THEN avg_units / b END AS lift
FROM (SELECT *, max(CASE WHEN kind = 'none' THEN avg_units END) OVER (PARTITION BY category) AS b FROM a)
"""


def product_price_range(movement: DataFrame) -> DataFrame:
    """Per product over all weeks: shelf and regular price range, mean shelf price,
    weeks with sales (distinct label texts) and number of sales."""
    s = sales(movement).where(F.col("upc").isNotNull())
    return s.groupBy("upc").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").cast("double").alias("avg_price"),
        F.min("base_price").alias("min_base_price"), F.max("base_price").alias("max_base_price"),
        F.count_distinct("week_end_date").alias("weeks"), F.count(F.lit(1)).alias("sales"),
    )


PRODUCT_PRICE_RANGE_SQL = f"""
WITH {SALES_CTE}
SELECT upc_n AS upc, min(price) AS min_price, max(price) AS max_price,
       CAST(avg(price) AS DOUBLE) AS avg_price, min(base_price) AS min_base_price,
       max(base_price) AS max_base_price, count(DISTINCT week_end_date) AS weeks, count(*) AS sales
FROM sales WHERE upc_n IS NOT NULL GROUP BY upc_n
"""


def discount_depth_by_week(movement: DataFrame) -> DataFrame:
    """Per week: priced sales, discounted ones, mean and greatest discount depth."""
    s = sales(movement).where(
        F.col("week").isNotNull() & F.col("price").isNotNull() & F.col("base_price").isNotNull()
        & (F.col("base_price") > 0)
    )
    depth = F.lit(1.0) - F.col("price").cast("double") / F.col("base_price").cast("double")
    discounted = F.col("price") < F.col("base_price")
    return s.groupBy("week").agg(
        F.count(F.lit(1)).alias("priced"), F.count_if(discounted).alias("discounted"),
        F.avg(F.when(discounted, depth)).alias("avg_depth"),
        F.max(F.when(discounted, depth)).alias("max_depth"),
    )


DISCOUNT_DEPTH_BY_WEEK_SQL = f"""
WITH {SALES_CTE}
SELECT week, count(*) AS priced, count(*) FILTER (WHERE price < base_price) AS discounted,
       avg(1 - CAST(price AS DOUBLE) / CAST(base_price AS DOUBLE)) FILTER (WHERE price < base_price) AS avg_depth,
       max(1 - CAST(price AS DOUBLE) / CAST(base_price AS DOUBLE)) FILTER (WHERE price < base_price) AS max_depth
FROM sales
WHERE week IS NOT NULL AND price IS NOT NULL AND base_price IS NOT NULL AND base_price > 0
GROUP BY week
"""


def price_quantiles_by_category(
    movement: DataFrame, products: DataFrame, dumped_at: str | None = None,
    quantiles: tuple[float, ...] = (0.5, 0.9),
) -> DataFrame:
    """Median and 90th percentile shelf price per category.

    Prices are cents, so sales collapse to (category, price, count) before any
    ordering; the quantile is then read exactly off a running count per
    category: the smallest price whose cumulative count reaches q * n. This is
    exact (rank error 0), needs one small shuffle, and no task ever sorts raw
    sales. Codes unknown to the dump count in category null.
    """
    s = sales(movement).where(F.col("upc").isNotNull() & F.col("price").isNotNull())
    per_product = s.groupBy("upc", "price").agg(F.count(F.lit(1)).alias("c"))
    dim = product_categories(products, dumped_at)
    per_price = per_product.join(dim, "upc", "left").groupBy("category", "price").agg(F.sum("c").alias("c"))
    w_run = Window.partitionBy("category").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_price.select(
        "category", "price",
        F.sum("c").over(w_run).alias("upto"),
        F.sum("c").over(Window.partitionBy("category")).alias("n"),
    )
    aggs = [F.count(F.lit(1)).alias("_rows"), F.max("n").alias("n")]
    names = []
    for q in quantiles:
        name = f"p{int(round(q * 100))}"
        names.append(name)
        aggs.append(F.min(F.when(F.col("upto") >= F.ceil(F.col("n") * F.lit(q)), F.col("price"))).alias(name))
    return ranked.groupBy("category").agg(*aggs).select("category", "n", *names)


PRICE_QUANTILES_BY_CATEGORY_SQL = f"""
WITH {SALES_CTE}, {DIM_CATEGORY_CTE}
SELECT d.category, count(*) AS n,
       quantile_disc(s.price, 0.5) AS p50, quantile_disc(s.price, 0.9) AS p90
FROM sales s LEFT JOIN dim d ON s.upc_n = d.upc_n
WHERE s.upc_n IS NOT NULL AND s.price IS NOT NULL
GROUP BY d.category
"""


def price_elasticity_by_category(movement: DataFrame, products: DataFrame, dumped_at: str | None = None) -> DataFrame:
    """Per category, least squares of ln(units) on ln(price) with an intercept.

    Sales reduce to per-product moments (count, means, centred sums of squares
    and cross products, computed by Spark's numerically stable aggregates),
    which are then pooled per category with the parallel-variance formula, so
    the join to products sees one row per product.
    """
    s = sales(movement).where(
        F.col("upc").isNotNull() & (F.col("units") > 0) & (F.col("price") > 0)
    ).select("upc", F.ln(F.col("price").cast("double")).alias("x"), F.ln(F.col("units").cast("double")).alias("y"))
    n = F.count(F.lit(1))
    per_product = s.groupBy("upc").agg(
        n.alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        (F.var_pop("x") * n).alias("sxx"), (F.var_pop("y") * n).alias("syy"),
        (F.covar_pop("x", "y") * n).alias("sxy"),
        F.min("x").alias("xmin"), F.max("x").alias("xmax"),
    )
    dim = product_categories(products, dumped_at)
    j = per_product.join(dim, "upc", "inner")
    # Category means from an aggregate joined back (null-safe), not a window:
    # a category with many products is never gathered in one task.
    means = j.groupBy("category").agg(
        (F.sum(F.col("n") * F.col("mx")) / F.sum("n")).alias("mean_x"),
        (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("mean_y"),
    ).alias("c")
    j = j.alias("p").join(means, F.col("p.category").eqNullSafe(F.col("c.category"))).select(
        "p.*", "c.mean_x", "c.mean_y"
    )
    dx, dy = F.col("mx") - F.col("mean_x"), F.col("my") - F.col("mean_y")
    pooled = j.groupBy("category").agg(
        F.sum("n").alias("n"), F.first("mean_x").alias("mean_x"), F.first("mean_y").alias("mean_y"),
        F.sum(F.col("sxx") + F.col("n") * dx * dx).alias("ss_x"),
        F.sum(F.col("syy") + F.col("n") * dy * dy).alias("ss_y"),
        F.sum(F.col("sxy") + F.col("n") * dx * dy).alias("ss_xy"),
        F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"),
    )
    fit = F.col("xmax") > F.col("xmin")
    slope = F.when(fit, F.col("ss_xy") / F.col("ss_x"))
    return pooled.select(
        "category", "n", slope.alias("slope"),
        F.when(fit, F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.when(fit & (F.col("ss_y") > 0), F.col("ss_xy") * F.col("ss_xy") / (F.col("ss_x") * F.col("ss_y"))).alias("r2"),
    )


PRICE_ELASTICITY_BY_CATEGORY_SQL = f"""
WITH {SALES_CTE}, {DIM_CATEGORY_CTE},
xy AS (SELECT d.category, ln(CAST(s.price AS DOUBLE)) AS x, ln(CAST(s.units AS DOUBLE)) AS y
       FROM sales s JOIN dim d ON s.upc_n = d.upc_n
       WHERE s.upc_n IS NOT NULL AND s.units > 0 AND s.price > 0)
SELECT category, count(*) AS n,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_r2(y, x) END AS r2
FROM xy GROUP BY category
"""


# --------------------------------------------------------------------------
# Rankings and running values


def top_products_per_week(movement: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest spend in each week (ties by code).

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so only k candidates per week and partition move.
    """
    per_product = (
        sales(movement).where(F.col("week").isNotNull() & F.col("upc").isNotNull())
        .groupBy("week", "upc").agg(F.sum("spend").alias("spend"))
        .where(F.col("spend").isNotNull())
    )
    w = Window.partitionBy("week").orderBy(F.col("spend").desc(), F.col("upc").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("week", F.col("rank").cast("int").alias("rank"), "upc", "spend")
    )


TOP_PRODUCTS_PER_WEEK_SQL = f"""
WITH {SALES_CTE},
p AS (SELECT week, upc_n AS upc, sum(spend) AS spend FROM sales
      WHERE week IS NOT NULL AND upc_n IS NOT NULL GROUP BY ALL HAVING sum(spend) IS NOT NULL)
SELECT week, CAST(rank AS INTEGER) AS rank, upc, spend FROM (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY spend DESC, upc ASC) AS rank FROM p)
WHERE rank <= 10
"""


def product_week_over_week(movement: DataFrame) -> DataFrame:
    """Each product's weekly units next to the units of the week seven days earlier."""
    weekly = (
        sales(movement).where(F.col("week").isNotNull() & F.col("upc").isNotNull())
        .groupBy("upc", "week").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    )
    prev = F.max("units").over(Window.partitionBy("upc").orderBy(F.unix_date("week")).rangeBetween(-7, -7))
    return weekly.select("upc", "week", "units", prev.alias("prev_units")).withColumn(
        "change", F.col("units") - F.col("prev_units")
    )


PRODUCT_WEEK_OVER_WEEK_SQL = f"""
WITH {SALES_CTE},
w AS (SELECT upc_n AS upc, week, coalesce(sum(units), 0) AS units FROM sales
      WHERE week IS NOT NULL AND upc_n IS NOT NULL GROUP BY ALL)
SELECT a.upc, a.week, a.units, b.units AS prev_units, a.units - b.units AS change
FROM w a LEFT JOIN w b ON a.upc = b.upc AND b.week = a.week - INTERVAL 7 DAY
"""


def store_product_cumulative_units(movement: DataFrame) -> DataFrame:
    """Running total of units per store and product over the weeks."""
    weekly = (
        sales(movement)
        .where(F.col("week").isNotNull() & F.col("upc").isNotNull() & F.col("store_num").isNotNull())
        .groupBy("store_num", "upc", "week")
        .agg(F.sum(F.coalesce(F.col("units"), F.lit(0))).alias("units"))
    )
    w = Window.partitionBy("store_num", "upc").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("cumulative_units", F.sum("units").over(w))


STORE_PRODUCT_CUMULATIVE_UNITS_SQL = f"""
WITH {SALES_CTE},
w AS (SELECT store_num, upc_n AS upc, week, sum(coalesce(units, 0)) AS units FROM sales
      WHERE week IS NOT NULL AND upc_n IS NOT NULL AND store_num IS NOT NULL GROUP BY ALL)
SELECT *, sum(units) OVER (PARTITION BY store_num, upc ORDER BY week
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_units
FROM w
"""


# --------------------------------------------------------------------------
# Delivery and label quality


def late_arrival_summary(movement: DataFrame, late_days: float = 7.0) -> DataFrame:
    """Per week: delivered rows, rows later than ``late_days``, longest delay, batches."""
    week = parse_week_label(F.col("week_end_date"))
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.to_timestamp(F.col("week")))) / F.lit(86_400e6)
    d = movement.select(week.alias("week"), "received_at", "batch_id").where(F.col("week").isNotNull())
    d = d.withColumn("delay", delay)
    return d.groupBy("week").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("delay") > late_days).alias("late_rows"),
        F.max("delay").alias("max_delay_days"), F.count_distinct("batch_id").alias("batches"),
    )


LATE_ARRIVAL_SUMMARY_SQL = f"""
WITH d AS (SELECT {week_sql()} AS week, received_at, batch_id FROM movement)
SELECT week, count(*) AS rows,
       count(*) FILTER (WHERE epoch(received_at) - epoch(CAST(week AS TIMESTAMPTZ)) > 7 * 86400) AS late_rows,
       max((epoch(received_at) - epoch(CAST(week AS TIMESTAMPTZ))) / 86400.0) AS max_delay_days,
       count(DISTINCT batch_id) AS batches
FROM d WHERE week IS NOT NULL GROUP BY week
"""


def week_label_anomalies(movement: DataFrame) -> DataFrame:
    """Rows whose week label would not match its week's canonical label, by kind.

    Rows are first counted per label (a partial aggregate; labels repeat
    across all the rows of a week), so the label is read and classified once
    per distinct label rather than once per row.
    """
    per_label = movement.groupBy("week_end_date").agg(F.count(F.lit(1)).alias("n"))
    label = F.col("week_end_date")
    d = per_label.select(parse_week_label(label).alias("week"), week_label_kind(label).alias("kind"), "n")
    return d.where(F.col("kind").isNotNull()).groupBy("week", "kind").agg(F.sum("n").alias("rows"))


def late_row_quarantine_report(movement: DataFrame) -> DataFrame:
    """Per delivery batch: rows the streamed fact load quarantines, by reason.

    The streamed load routes a row to its week only when the label is exactly
    canonical and names a Wednesday (:func:`shelfwise.functions.dates.exact_week`);
    this report counts, for every batch that delivered such rows, how many went
    to the quarantine for each reason
    (:func:`shelfwise.functions.dates.quarantine_reason`), next to the batch's
    rows and first arrival. Deliveries are first counted per (batch, label)
    with a partial aggregate, since a batch carries a few distinct labels, so
    the label is classified once per batch and label instead of once per row;
    the per-batch totals come from a window over the aggregated rows (a handful
    per batch), so a batch holding most rows costs no more than any other.
    """
    per_label = movement.groupBy("batch_id", "week_end_date").agg(
        F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("first_received_at")
    )
    per = (
        per_label.withColumn("reason", quarantine_reason(F.col("week_end_date")))
        .groupBy("batch_id", "reason")
        .agg(F.sum("rows").alias("rows"), F.min("first_received_at").alias("first_received_at"))
    )
    batch = Window.partitionBy("batch_id")
    out = per.select(
        "batch_id", F.min("first_received_at").over(batch).alias("received_at"), "reason", "rows",
        F.sum("rows").over(batch).alias("batch_rows"),
    )
    return out.where(F.col("reason").isNotNull()).withColumn(
        "share", F.col("rows").cast("double") / F.col("batch_rows")
    )


LATE_ROW_QUARANTINE_REPORT_SQL = f"""
WITH l AS (SELECT batch_id, received_at, week_end_date AS label, {week_sql()} AS d FROM movement),
r AS (SELECT batch_id, received_at,
             CASE WHEN label IS NULL THEN 'no_label'
                  WHEN label = strftime(d, '%d-%b-%y') AND dayofweek(d) = 3 THEN NULL
                  WHEN d IS NULL THEN 'unreadable'
                  WHEN label = strftime(d, '%d-%b-%y') THEN 'not_wednesday'
                  WHEN label = strftime(d, '%-d-%b-%y') THEN 'unpadded'
                  WHEN lower(label) = lower(strftime(d, '%d-%b-%y')) THEN 'case'
                  ELSE 'other' END AS reason
      FROM l),
b AS (SELECT batch_id, min(received_at) AS received_at, count(*) AS batch_rows FROM r GROUP BY batch_id)
SELECT r.batch_id, b.received_at, r.reason, count(*) AS rows, b.batch_rows,
       CAST(count(*) AS DOUBLE) / b.batch_rows AS share
FROM r JOIN b ON r.batch_id IS NOT DISTINCT FROM b.batch_id
WHERE r.reason IS NOT NULL
GROUP BY r.batch_id, b.received_at, r.reason, b.batch_rows
"""


def duplicate_sales(movement: DataFrame) -> DataFrame:
    """Distinct sales with the first delivery and the number of deliveries."""
    return first_deliveries(movement)


MOVEMENT_DEDUP_SQL = """
SELECT week_end_date, store_num, upc, units, visits, hhs, spend, price, base_price, feature,
       display, tpr_only, min(batch_id) FILTER (WHERE received_at = first) AS batch_id,
       first AS first_received_at, deliveries
FROM (SELECT *, min(received_at) OVER g AS first, count(*) OVER g AS deliveries
      FROM movement
      WINDOW g AS (PARTITION BY week_end_date, store_num, upc, units, visits, hhs, spend, price,
                   base_price, feature, display, tpr_only, extra_1, extra_2))
GROUP BY week_end_date, store_num, upc, units, visits, hhs, spend, price, base_price, feature,
         display, tpr_only, extra_1, extra_2, first, deliveries
"""


# --------------------------------------------------------------------------
# Product codes


def unmatched_movement_upcs(movement: DataFrame, products: DataFrame) -> DataFrame:
    """Sold codes that no product dump knows, with rows, units and first/last week."""
    week = parse_week_label(F.col("week_end_date"))
    per_code = (
        movement.where(F.col("upc").isNotNull())
        .select(normalize_upc(F.col("upc")).alias("upc"), "units", week.alias("week"))
        .groupBy("upc")
        .agg(
            F.count(F.lit(1)).alias("rows"), _sum_or_null("units"),
            F.min("week").alias("first_week"), F.max("week").alias("last_week"),
        )
    )
    known = products.where(F.col("upc").isNotNull()).select(normalize_upc(F.col("upc")).alias("upc"), F.lit(True).alias("known")).distinct()
    # Spark would move an anti join below the sums, where a code has all its sales rows.
    return per_code.join(known, "upc", "left").where(F.col("known").isNull()).drop("known")


UNMATCHED_MOVEMENT_UPCS_SQL = f"""
WITH m AS (SELECT {upc_sql()} AS upc, units, {week_sql()} AS week FROM movement WHERE upc IS NOT NULL),
k AS (SELECT DISTINCT {upc_sql()} AS upc FROM products WHERE upc IS NOT NULL)
SELECT upc, count(*) AS rows, sum(units) AS units, min(week) AS first_week, max(week) AS last_week
FROM m WHERE upc NOT IN (SELECT upc FROM k) GROUP BY upc
"""


def upc_normalize_match(movement: DataFrame, products: DataFrame, dumped_at: str | None = None) -> DataFrame:
    """Per distinct sold code: does it match the dump as is, and once normalised?"""
    per_code = movement.where(F.col("upc").isNotNull()).groupBy("upc").agg(F.count(F.lit(1)).alias("rows"))
    dump = dump_rows(products, dumped_at).where(F.col("upc").isNotNull())
    raw = dump.select(F.col("upc").alias("raw_upc")).distinct().withColumn("raw_match", F.lit(True))
    norm = dump.select(normalize_upc(F.col("upc")).alias("norm_upc")).distinct().withColumn(
        "normalised_match", F.lit(True)
    )
    j = per_code.withColumn("normalised", normalize_upc(F.col("upc")))
    j = j.join(raw, j.upc == raw.raw_upc, "left").join(norm, F.col("normalised") == norm.norm_upc, "left")
    return j.select(
        "upc", "normalised", F.coalesce("raw_match", F.lit(False)).alias("raw_match"),
        F.coalesce("normalised_match", F.lit(False)).alias("normalised_match"), "rows",
    )


UPC_NORMALIZE_MATCH_SQL = f"""
WITH d AS (SELECT upc FROM products WHERE dumped_at = TIMESTAMPTZ '2012-01-05 07:00:00+00' AND upc IS NOT NULL)
SELECT upc, {upc_sql()} AS normalised,
       upc IN (SELECT upc FROM d) AS raw_match,
       {upc_sql()} IN (SELECT {upc_sql()} FROM d) AS normalised_match,
       count(*) AS rows
FROM movement WHERE upc IS NOT NULL GROUP BY upc
"""


def approx_top_products(movement: DataFrame, share: float = 0.01) -> DataFrame:
    """Products whose units reach ``share`` of all units (positive units only).

    Units are summed per code with map-side partial aggregation, so one pass
    over the sales rows shuffles at most one row per code and task; the total
    is read from the per-code sums as a scalar subquery. The sums are exact,
    which meets any stated error bound.
    """
    per_code = (
        movement.where(F.col("upc").isNotNull() & (F.col("units") > 0))
        .groupBy(normalize_upc(F.col("upc")).alias("upc"))
        .agg(F.sum("units").alias("units"))
    )
    total = per_code.agg(F.sum("units")).scalar()
    return per_code.where(F.col("units") >= total * F.lit(share)).select(
        "upc", F.col("units").cast("double").alias("est_units")
    )


def approx_distinct_upcs_per_store(movement: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct products per store, estimated with theta sketches in one pass.

    A sketch keeps at most 2**log_size hashes per store, so memory is fixed
    however many products it sells, and counts exactly up to that many.
    """
    rows = movement.where(F.col("store_num").isNotNull() & F.col("upc").isNotNull()).select(
        "store_num", normalize_upc(F.col("upc")).alias("upc")
    )
    return rows.groupBy("store_num").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("upc", log_size)).cast("double").alias("products"),
        F.count(F.lit(1)).alias("exact_rows"),
    )

