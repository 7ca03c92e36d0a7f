"""Demand forecast and as-of lookup on made-up sales and dumps."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_week_label
from shelfwise.plans import forecast
from shelfwise.sources.tables import read_table
from shelfwise.workspace import new_run_dir

START = dt.date(2011, 10, 12)
SALE = (
    "week_end_date string, store_num bigint, upc string, units int, visits int, hhs int, spend decimal(38,2), price decimal(38,2), "
    "base_price decimal(38,2), feature int, display int, tpr_only int, extra_1 string, extra_2 string, batch_id bigint, received_at timestamp"
)


def _forecast(movement):
    rows = forecast.weekly_demand_forecast(movement, new_run_dir(movement.sparkSession, "forecast"), START)
    return sorted((tuple(r) for r in rows.drop("units").collect()), key=repr)


def test_forecast_uses_nothing_of_the_forecast_weeks(spark, sf0001):
    movement = read_table(spark, sf0001, "movement")
    late = parse_week_label(F.col("week_end_date")) >= F.lit(START)
    # Different sales stay different, so that their number does not change.
    outcome = {c: F.when(late, F.col(c) * 3 + 1).otherwise(F.col(c)).cast(movement.schema[c].dataType) for c in ("units", "visits", "hhs", "spend")}
    before, after = _forecast(movement), _forecast(movement.withColumns(outcome))
    assert len(before) == len(after) > 500
    for a, b in zip(before, after):
        assert a[:-1] == b[:-1] and math.isclose(a[-1], b[-1], rel_tol=1e-9)


def test_forecast_beats_the_mean_by_half(spark, sf0001):
    movement = read_table(spark, sf0001, "movement")
    rows = forecast.weekly_demand_forecast(movement, new_run_dir(spark, "forecast"), START)
    means = forecast.sales(movement).where((F.col("week") < F.lit(START)) & F.col("upc").isNotNull()).groupBy("upc").agg(F.avg("units").alias("mean"))
    errors = rows.where("units is not null").join(means, "upc").agg(F.sum((F.col("units") - F.col("forecast")) ** 2), F.sum((F.col("units") - F.col("mean")) ** 2))
    own, plain = errors.first()
    assert own < plain / 2


def test_forecast_finds_the_effects(spark):
    """Made-up sales: promotion doubles the units, half the price quadruples them, one store sells thrice as much."""
    draw, rows = random.Random(16), []
    for week in range(60):
        day = (START + dt.timedelta(days=7 * (week - 57))).strftime("%d-%b-%y")
        for upc, rate in (("11", 5), ("22", 40), ("0033", 12)):
            for store, factor in ((1, 1), (2, 3)):
                promoted, cheap = draw.random() < 0.4, draw.random() < 0.5
                units = round(rate * factor * (1 + promoted) * (4 if cheap else 1) * draw.uniform(0.97, 1.03))
                rows.append((day, store, upc, units, 1, 1, None, 5 if cheap else 10, 10, int(promoted), 0, 0, None, None, 1, None))
    day = START.strftime("%d-%b-%y")
    rows += [(day, None, "999", None, None, None, None, None, None, None, None, None, None, None, 1, None), (day, 9, "22", -3, 1, 1, None, 0, 10, 1, 1, 1, None, None, 1, None)]
    text = SALE.replace("decimal(38,2)", "int")
    sales = spark.createDataFrame(rows, text).select([F.col(f.name).cast("decimal(38,2)") if f.name in ("spend", "price", "base_price") else f.name for f in spark.createDataFrame([], SALE).schema])
    found = forecast.weekly_demand_forecast(sales, new_run_dir(spark, "forecast"), START).collect()
    assert len(found) == 3 * 6 + 2 and all(math.isfinite(r.forecast) and r.forecast >= 0 for r in found)
    assert all(abs(r.forecast / r.units - 1) < 0.15 for r in found if (r.units or 0) > 0)
    assert {r.upc for r in found} == {"11", "22", "33", "999"}
    assert forecast.weekly_demand_forecast(sales.limit(0), new_run_dir(spark, "forecast"), START).count() == 0
