"""Daily area reports fetched from a JSON endpoint.

A fetch is *valid* when its status is 200, its body parses as one JSON object
and its ``UpdateDate`` is day-first 'd/m/yyyy h:mm' text naming a real moment.
Bodies are parsed once into Spark's VARIANT type; fields are read from it with
typed accessors, so escaped and literal non-ASCII text decode alike and field
order does not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, parse_report_timestamp
from shelfwise.plans.oracle_sql import REPORT_DOCS_CTE, REPORT_FIELDS_SQL
from shelfwise.schemas import REPORT_COUNT_FIELDS, REPORT_SOURCE_TYPE

TEXT_FIELDS = ["AreaCode", "AreaName", "Notes"]


def _field(doc: Column, name: str, type_: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", type_)


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Add the parsed document and a ``reason`` (null when the fetch is valid).

    Reasons, first that applies: 'status' (not 200), 'no_body', 'not_json'
    (not one JSON object), 'no_date' (UpdateDate missing or not text),
    'bad_date' (not a real day-first date and time).
    """
    # A repeated key keeps its last value, as most JSON readers have it.
    fetches.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # The parser stops after one value, so an end mark shows whether the body is exactly one.
    body = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"end"]')))
    one = (F.try_variant_get(body, "$[1]", "string") == "end") & F.try_variant_get(body, "$[2]", "variant").isNull()
    d = fetches.withColumn("doc", F.when(one, F.try_variant_get(body, "$[0]", "variant")))
    is_object = F.coalesce(F.schema_of_variant(F.col("doc")).startswith("OBJECT"), F.lit(False))
    date_type = F.schema_of_variant(F.variant_get(F.col("doc"), "$.UpdateDate", "variant"))
    is_text = F.coalesce(date_type == "STRING", F.lit(False))
    update_text = F.when(is_text, _field(F.col("doc"), "UpdateDate", "string"))
    d = d.withColumn("is_object", is_object).withColumn("update_text", update_text)
    d = d.withColumn("update_ts", parse_report_timestamp(F.col("update_text")))
    reason = (
        F.when(F.col("http_status") != 200, "status")
        .when(F.col("body").isNull(), "no_body")
        .when(~F.col("is_object"), "not_json")
        .when(F.col("update_text").isNull(), "no_date")
        .when(F.col("update_ts").isNull(), "bad_date")
    )
    return d.withColumn("reason", reason)


def document_columns(doc: Column | None = None) -> list[Column]:
    """The report fields of a parsed document, typed as the report table has them."""
    doc = F.col("doc") if doc is None else doc
    return (
        [_field(doc, c, "string").alias(c) for c in TEXT_FIELDS[:2]]
        + [_field(doc, c, "bigint").alias(c) for c in REPORT_COUNT_FIELDS]
        + [_field(doc, "Source", REPORT_SOURCE_TYPE).alias("Source"), _field(doc, "Notes", "string").alias("Notes")]
    )


def report_json_to_rows(fetches: DataFrame) -> DataFrame:
    """One row per status-200 fetch whose body is a JSON object, fields as columns."""
    p = parse_fetches(fetches).where((F.col("http_status") == 200) & F.col("is_object"))
    c = document_columns()
    return p.select("fetch_id", F.col("update_text").alias("UpdateDate"), *c[:2], *c[2:])


def normalize_report_date(fetches: DataFrame) -> DataFrame:
    """Per parsed document: the UpdateDate text, its ISO date (or null), validity."""
    p = parse_fetches(fetches).where((F.col("http_status") == 200) & F.col("is_object"))
    iso = F.date_format(F.to_date(F.col("update_ts")), "yyyy-MM-dd")
    return p.select("fetch_id", "update_text", iso.alias("update_date"), iso.isNotNull().alias("valid"))


def filter_report_date(fetches: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Documents whose own update date is the run date (others drop out, not fatal)."""
    n = normalize_report_date(fetches)
    return n.where(F.col("update_date") == F.lit(as_date(run_date).isoformat())).select(
        "fetch_id", "update_text", "update_date"
    )


def valid_reports(fetches: DataFrame) -> DataFrame:
    """Valid fetches as report rows: fetch columns, UpdateDate as a date, fields."""
    p = parse_fetches(fetches).where(F.col("reason").isNull())
    return p.select(
        "fetch_id", "fetched_at", F.to_date("update_ts").alias("UpdateDate"), "update_ts", *document_columns()
    )


def invalid_fetches(fetches: DataFrame) -> DataFrame:
    """Fetches set aside, with the reason they could not be loaded."""
    return parse_fetches(fetches).where(F.col("reason").isNotNull()).select(
        "fetch_id", "fetched_at", "url", "http_status", "body", "reason"
    )


def report_fetch_failures(fetches: DataFrame) -> DataFrame:
    """Per fetch day and reason, the fetches that could not be loaded."""
    return (
        parse_fetches(fetches).where(F.col("reason").isNotNull())
        .groupBy(F.to_date("fetched_at").alias("fetch_date"), "reason")
        .agg(F.count(F.lit(1)).alias("fetches"))
    )


def report_daily_series(fetches: DataFrame) -> DataFrame:
    """One row per area and report day; the latest valid fetch wins.

    The winner is picked by ``max`` over a struct ordered (update time,
    fetched_at, fetch_id), a single aggregate with no sort of the group.
    """
    v = valid_reports(fetches).where(F.col("AreaCode").isNotNull())
    best = F.max(F.struct(
        "update_ts", "fetched_at", "fetch_id", "AreaName", "CasesTotal", "CasesNew", "Deaths", "DeathsNew"
    ))
    return v.groupBy(F.col("AreaCode").alias("area_code"), F.col("UpdateDate").alias("report_date")).agg(
        best.alias("b"), F.count(F.lit(1)).alias("fetches")
    ).select(
        "area_code", "report_date",
        F.col("b.AreaName").alias("area_name"), F.col("b.CasesTotal").alias("cases_total"),
        F.col("b.CasesNew").alias("cases_new"), F.col("b.Deaths").alias("deaths_total"),
        F.col("b.DeathsNew").alias("deaths_new"), F.col("b.fetch_id").alias("fetch_id"), "fetches",
    )


def report_rolling_new_cases(fetches: DataFrame, days: int = 7) -> DataFrame:
    """Rolling mean of new cases per area over the last ``days`` series days present."""
    s = report_daily_series(fetches)
    w = (
        Window.partitionBy("area_code")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return s.select(
        "area_code", "report_date", "cases_new",
        F.avg("cases_new").over(w).alias("rolling_mean"),
        F.count("cases_new").over(w).cast("int").alias("days_used"),
    )


def report_series_consistency(fetches: DataFrame) -> DataFrame:
    """Per area and report day: does the running case total agree with the day's new cases?

    Each day of the daily series is compared with the area's previous report
    day. When that is the day before, ``cases_total`` should exceed the
    previous total by exactly ``cases_new``: 'consistent' or 'mismatch' (with
    the ``difference``). After a gap the new cases of the missing days are
    unknown, so only the direction is checked: 'gap' when the total did not
    fall, 'decrease' when it did. 'first' marks an area's first day and
    'missing_counts' a day whose counts are absent. The window runs over the
    series (one row per area and day), never over fetches.
    """
    return series_consistency(report_daily_series(fetches))


def series_consistency(s: DataFrame) -> DataFrame:
    """:func:`report_series_consistency` over a daily series
    (``area_code``, ``report_date``, ``cases_total``, ``cases_new``)."""
    w = Window.partitionBy("area_code").orderBy("report_date")
    prev_date, prev_total = F.lag("report_date").over(w), F.lag("cases_total").over(w)
    p = s.select(
        "area_code", "report_date", "cases_total", "cases_new",
        prev_date.alias("previous_date"), prev_total.alias("previous_total"),
    )
    counts_missing = F.col("cases_total").isNull() | F.col("previous_total").isNull()
    consecutive = F.col("previous_date") == F.date_sub(F.col("report_date"), 1)
    diff = F.col("cases_total") - F.col("previous_total") - F.col("cases_new")
    status = (
        F.when(F.col("previous_date").isNull(), "first")
        .when(counts_missing | (consecutive & F.col("cases_new").isNull()), "missing_counts")
        .when(consecutive & (diff == 0), "consistent")
        .when(consecutive, "mismatch")
        .when(F.col("cases_total") >= F.col("previous_total"), "gap")
        .otherwise("decrease")
    )
    return p.select("*", status.alias("status"), F.when(consecutive, diff).alias("difference"))


def latest_bodies(fetches: DataFrame) -> DataFrame:
    """Per requested URL, the body of the last fetch with a body (fetched_at, then fetch_id)."""
    area = F.regexp_extract(F.col("url"), r"[?&]area=([^&]*)", 1)
    last = F.max_by(F.col("body"), F.struct("fetched_at", "fetch_id"))
    return (
        fetches.where(F.col("body").isNotNull())
        .groupBy("url").agg(last.alias("body"))
        .select(area.alias("area_code"), "url", "body")
    )


NORMALIZE_REPORT_DATE_SQL = f"""
WITH {REPORT_DOCS_CTE}
SELECT fetch_id, update_text, strftime(update_ts, '%Y-%m-%d') AS update_date, update_ts IS NOT NULL AS valid
FROM parsed WHERE http_status = 200 AND is_object
"""

FILTER_REPORT_DATE_SQL = f"""
WITH {REPORT_DOCS_CTE}
SELECT fetch_id, update_text, strftime(update_ts, '%Y-%m-%d') AS update_date
FROM parsed WHERE http_status = 200 AND is_object AND CAST(update_ts AS DATE) = DATE '2021-08-15'
"""

REPORT_FETCH_FAILURES_SQL = f"""
WITH {REPORT_DOCS_CTE}
SELECT CAST(fetched_at AS DATE) AS fetch_date, reason, count(*) AS fetches
FROM reasoned WHERE reason IS NOT NULL GROUP BY ALL
"""

REPORT_JSON_TO_ROWS_SQL = f"""
WITH {REPORT_DOCS_CTE}
SELECT fetch_id, update_text AS UpdateDate, {REPORT_FIELDS_SQL}
FROM parsed WHERE http_status = 200 AND is_object
"""

REPORT_DAILY_SERIES_SQL = f"""
WITH {REPORT_DOCS_CTE},
v AS (SELECT *, {REPORT_FIELDS_SQL} FROM reasoned WHERE reason IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY AreaCode, CAST(update_ts AS DATE)
                                   ORDER BY update_ts DESC, fetched_at DESC, fetch_id DESC) AS rn,
             count(*) OVER (PARTITION BY AreaCode, CAST(update_ts AS DATE)) AS fetches
      FROM v WHERE AreaCode IS NOT NULL)
SELECT AreaCode AS area_code, CAST(update_ts AS DATE) AS report_date, AreaName AS area_name,
       CasesTotal AS cases_total, CasesNew AS cases_new, Deaths AS deaths_total, DeathsNew AS deaths_new,
       fetch_id, fetches
FROM r WHERE rn = 1
"""

REPORT_ROLLING_NEW_CASES_SQL = f"""
WITH series AS ({REPORT_DAILY_SERIES_SQL})
SELECT area_code, report_date, cases_new,
       avg(cases_new) OVER w AS rolling_mean, CAST(count(cases_new) OVER w AS INTEGER) AS days_used
FROM series
WINDOW w AS (PARTITION BY area_code ORDER BY report_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

# Report table rows of one run date (the daily load appends these).
DAILY_REPORT_LOAD_SQL = f"""
WITH {REPORT_DOCS_CTE}
SELECT CAST(update_ts AS DATE) AS UpdateDate, {REPORT_FIELDS_SQL}
FROM reasoned WHERE reason IS NULL AND CAST(update_ts AS DATE) = DATE '2021-08-15'
"""

REPLACE_REPORT_DATE_SQL = f"""
WITH {REPORT_DOCS_CTE}
SELECT CAST(update_ts AS DATE) AS UpdateDate, {REPORT_FIELDS_SQL}
FROM reasoned WHERE reason IS NULL AND CAST(update_ts AS DATE) IN (DATE '2021-08-15', DATE '2021-08-16')
"""

REPORT_SERIES_CONSISTENCY_SQL = f"""
WITH series AS ({REPORT_DAILY_SERIES_SQL}),
p AS (SELECT area_code, report_date, cases_total, cases_new,
             lag(report_date) OVER w AS previous_date, lag(cases_total) OVER w AS previous_total
      FROM series WINDOW w AS (PARTITION BY area_code ORDER BY report_date)),
c AS (SELECT *, previous_date = report_date - INTERVAL 1 DAY AS consecutive,
             cases_total - previous_total - cases_new AS d FROM p)
SELECT area_code, report_date, cases_total, cases_new, previous_date, previous_total,
       CASE WHEN previous_date IS NULL THEN 'first'
            WHEN cases_total IS NULL OR previous_total IS NULL OR (consecutive AND cases_new IS NULL)
                 THEN 'missing_counts'
            WHEN consecutive AND d = 0 THEN 'consistent'
            WHEN consecutive THEN 'mismatch'
            WHEN cases_total >= previous_total THEN 'gap'
            ELSE 'decrease' END AS status,
       CASE WHEN consecutive THEN d END AS difference
FROM c
"""


def report_gap_fill(fetches: DataFrame) -> DataFrame:
    """New cases and deaths for every calendar day between an area's first and last reported day.

    Days without a report share the increase of the running totals over their gap
    evenly; a day counts as reported if both totals are there. Only reported days pass
    through the window, and each is then spread over the days since the one before.
    """
    return filled_gaps(report_daily_series(fetches))


def filled_gaps(series: DataFrame) -> DataFrame:
    """:func:`report_gap_fill` over a daily series (``area_code``, ``report_date``, ``cases_total``, ``deaths_total``)."""
    reported = series.where(F.col("cases_total").isNotNull() & F.col("deaths_total").isNotNull())
    w = Window.partitionBy("area_code").orderBy("report_date")
    before = {f"last_{c}": F.lag(c).over(w) for c in ("report_date", "cases_total", "deaths_total")}
    steps = reported.withColumns(before).where(F.col("last_report_date").isNotNull())
    days = F.datediff("report_date", "last_report_date")

    def daily(total: str) -> Column:
        return (F.col(total) - F.col(f"last_{total}")).cast("double") / days

    each_day = F.explode(F.sequence(F.date_add("last_report_date", 1), F.col("report_date")))
    return steps.select(
        "area_code", "report_date", each_day.alias("day"), daily("cases_total").alias("new_cases"), daily("deaths_total").alias("new_deaths")
    ).select("area_code", "day", (F.col("day") == F.col("report_date")).alias("reported"), "new_cases", "new_deaths")


REPORT_GAP_FILL_SQL = f"""
WITH series AS ({REPORT_DAILY_SERIES_SQL}),
r AS (SELECT * FROM series WHERE cases_total IS NOT NULL AND deaths_total IS NOT NULL),
d AS (SELECT area_code, CAST(unnest(generate_series(min(report_date) + 1, max(report_date), INTERVAL 1 DAY)) AS DATE) AS day
      FROM r GROUP BY area_code)
SELECT d.area_code, d.day, b.report_date = d.day AS reported,
       (b.cases_total - a.cases_total) / CAST(b.report_date - a.report_date AS DOUBLE) AS new_cases,
       (b.deaths_total - a.deaths_total) / CAST(b.report_date - a.report_date AS DOUBLE) AS new_deaths
FROM d ASOF JOIN r a ON d.area_code = a.area_code AND d.day > a.report_date
ASOF JOIN r b ON d.area_code = b.area_code AND d.day <= b.report_date
"""
