"""Forecast of units from past sales, planned prices and planned promotions.

Expected units of a sale are a product's base rate, times the store's factor, times
the effect of promotion and discount. The effects are those of a Poisson regression
with a rate of its own for every product: for given effects the best rates are plain
ratios of sums, so each step of the fit is one aggregate over the products, and only
sums over all products reach the driver, whatever their number.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date
from shelfwise.plans.sales import sales

FORECAST_WEEKS = 13
MAX_STEPS = 25
#: Sales at the common rate that are added to each product's own, and to each store's.
PRODUCT_PRIOR, STORE_PRIOR = 3.0, 50.0


def effects() -> dict[str, Column]:
    """What is known of a planned sale: promotion by kind, and the logarithm of the discount.

    Null flags count as 0, and a missing or odd price as no discount; discounts are
    taken in steps of 1% and up to 80%.
    """
    flags = {c: F.coalesce((F.col(c) == 1).cast("double"), F.lit(0.0)) for c in ("feature", "display", "tpr_only")}
    ratio = F.expr("case when price > 0 and base_price > 0 then round(double(price) / double(base_price), 2) end")
    return {
        "promoted": F.greatest(*flags.values()), "featured": flags["feature"], "displayed": flags["display"],
        "discount": F.log(F.least(F.greatest(F.coalesce(ratio, F.lit(1.0)), F.lit(0.2)), F.lit(2.0))),
    }


EFFECTS = ["promoted", "featured", "displayed", "discount"]


def _lift(weights: np.ndarray) -> Column:
    """Units of a sale with these effects over those of a plain sale."""
    return F.exp(sum((F.lit(float(w)) * F.col(e) for w, e in zip(weights, EFFECTS)), F.lit(0.0)))


def fit_effects(cells: DataFrame) -> np.ndarray:
    """Weights of the effects, from rows of ``upc``, effects, number of sales ``n`` and ``units``.

    Newton steps on the likelihood in which every product has its best own rate.
    """
    pairs = [(a, b) for a in EFFECTS for b in EFFECTS if a <= b]
    weights = np.zeros(len(EFFECTS))
    for _ in range(MAX_STEPS):
        plain = F.col("n") * _lift(weights)
        per_product = cells.withColumn("plain", plain).groupBy("upc").agg(
            F.greatest(F.sum("units"), F.lit(0)).cast("double").alias("units"), F.sum("plain").alias("plain"),
            *[F.sum(F.col("units") * F.col(e)).alias(f"u_{e}") for e in EFFECTS],
            *[F.sum(F.col("plain") * F.col(e)).alias(f"p_{e}") for e in EFFECTS],
            *[F.sum(F.col("plain") * F.col(a) * F.col(b)).alias(f"q_{a}_{b}") for a, b in pairs],
        )
        rate = F.col("units") / F.col("plain")
        sums = per_product.agg(
            *[F.sum(F.col(f"u_{e}") - rate * F.col(f"p_{e}")).alias(e) for e in EFFECTS],
            *[F.sum(rate * (F.col(f"q_{a}_{b}") - F.col(f"p_{a}") * F.col(f"p_{b}") / F.col("plain"))).alias(f"{a}_{b}") for a, b in pairs],
        ).first()
        slope = np.array([sums[e] or 0.0 for e in EFFECTS])
        curve = np.array([[sums[f"{min(a, b)}_{max(a, b)}"] or 0.0 for b in EFFECTS] for a in EFFECTS])
        # Effects that never vary within a product cannot be told from its rate, and stay at 0.
        step = np.linalg.lstsq(curve + 1e-6 * np.eye(len(EFFECTS)), slope, rcond=1e-9)[0]
        step *= min(1.0, 1.0 / max(np.abs(step).max(), 1e-12))
        weights = weights + step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def weekly_demand_forecast(movement: DataFrame, work_dir: str, first_week: str | dt.date, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Expected units of every sale planned for ``weeks`` weeks from ``first_week`` on, beside those sold.

    Learns only from sales of earlier weeks; of a forecast sale only week, store,
    product, prices and promotion flags are used. New products get the common
    rate, unknown stores no factor of their own. Intermediate sums go to ``work_dir``.
    """
    spark, start = movement.sparkSession, as_date(first_week)
    known = sales(movement).where(F.col("week").isNotNull() & F.col("upc").isNotNull())
    past = known.where((F.col("week") <= F.lit(start - dt.timedelta(days=7))) & F.col("units").isNotNull()).withColumns(effects())
    past.groupBy("upc", "store_num", *EFFECTS).agg(F.count(F.lit(1)).alias("n"), F.sum("units").alias("units")).write.parquet(f"{work_dir}/by_store")
    by_store = spark.read.parquet(f"{work_dir}/by_store")
    by_store.groupBy("upc", *EFFECTS).agg(F.sum("n").alias("n"), F.sum("units").alias("units")).write.parquet(f"{work_dir}/by_product")
    cells = spark.read.parquet(f"{work_dir}/by_product")

    weights = fit_effects(cells)
    plain = F.sum(F.col("n") * _lift(weights))
    total = cells.agg(F.greatest(F.sum("units"), F.lit(0)).alias("units"), plain.alias("plain")).first()
    common = total["units"] / total["plain"] if total["plain"] else 0.0
    prior = PRODUCT_PRIOR
    rates = cells.groupBy("upc").agg(((F.greatest(F.sum("units"), F.lit(0)) + prior * common) / (plain + prior)).alias("rate"))
    expected = F.sum(F.col("n") * F.col("rate") * _lift(weights))
    # A store's factor compares its units with what its products would sell anywhere.
    prior = STORE_PRIOR * common
    factors = by_store.where("store_num is not null").join(rates, "upc").groupBy("store_num").agg(
        ((F.greatest(F.sum("units"), F.lit(0)) + prior) / F.greatest(expected + prior, F.lit(1e-9))).alias("factor")
    )
    planned = known.where(F.col("week").isin([start + dt.timedelta(days=7 * i) for i in range(weeks)])).withColumns(effects())
    forecast = F.coalesce("rate", F.lit(common)) * F.coalesce("factor", F.lit(1.0)) * _lift(weights)
    return planned.join(rates, "upc", "left").join(factors, "store_num", "left").select(
        "week", "store_num", "upc", "price", "units", forecast.alias("forecast")
    )
