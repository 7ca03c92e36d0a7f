"""Shared fragments of the DuckDB reference SQL used to test the analyses.

Each analysis module keeps the reference SQL of its queries as top-level
constants beside the Spark code; these fragments spell out the shared column
rules (lenient week reading, product-code normalisation, distinct sales) once.
"""

from __future__ import annotations


def week_sql(col: str = "week_end_date") -> str:
    """Lenient week label reading: day with or without zero, month in any case, year 2000 + yy."""
    month = (
        "list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], "
        f"lower(split_part({col}, '-', 2)))"
    )
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') THEN "
        f"CAST(try_strptime(lpad(split_part({col}, '-', 1), 2, '0') || '-' || lpad(CAST({month} AS VARCHAR), 2, '0') "
        f"|| '-' || CAST(2000 + CAST(split_part({col}, '-', 3) AS INTEGER) AS VARCHAR), '%d-%m-%Y') AS DATE) END"
    )


def upc_sql(col: str = "upc") -> str:
    """Leading zeros removed from all-digit codes."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]+') "
        f"THEN coalesce(nullif(ltrim({col}, '0'), ''), '0') ELSE {col} END"
    )


SALE_COLUMNS_SQL = (
    "week_end_date, store_num, upc, units, visits, hhs, spend, price, base_price, "
    "feature, display, tpr_only, extra_1, extra_2"
)

# Distinct sales with the lenient week and the normalised code.
SALES_CTE = (
    f"sales AS (SELECT *, {week_sql()} AS week, {upc_sql()} AS upc_n "
    f"FROM (SELECT DISTINCT {SALE_COLUMNS_SQL} FROM movement))"
)

LATEST_DUMP = "TIMESTAMPTZ '2012-01-05 07:00:00+00'"

# Product code -> category from the latest dump.
DIM_CATEGORY_CTE = (
    f"dim AS (SELECT {upc_sql()} AS upc_n, min(category) AS category FROM products "
    f"WHERE dumped_at = {LATEST_DUMP} GROUP BY 1)"
)


def conformed_facts_sql(where: str, execution_date: str) -> str:
    """Movement rows conformed to fact_transactions, as the weekly load stores them."""
    return (
        f"SELECT left(week_end_date, 40) AS week_end_date, TRY_CAST(store_num AS INTEGER) AS store_num, "
        f"{upc_sql('left(upc, 100)')} AS upc, units, visits, hhs, spend, price, base_price, feature, "
        f"display, tpr_only, {execution_date} AS execution_date FROM movement WHERE {where}"
    )


# Backfilled facts: each Wednesday of the range matched by its exact label.
def backfill_sql(start: str, end: str) -> str:
    weeks = (
        f"(SELECT CAST(w AS DATE) AS d, strftime(w, '%d-%b-%y') AS label "
        f"FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 7 DAY) t(w))"
    )
    return (
        f"SELECT left(week_end_date, 40) AS week_end_date, TRY_CAST(store_num AS INTEGER) AS store_num, "
        f"{upc_sql('left(upc, 100)')} AS upc, units, visits, hhs, spend, price, base_price, feature, "
        f"display, tpr_only, w.d AS execution_date FROM movement m JOIN {weeks} w ON m.week_end_date = w.label"
    )


# Size text -> litres and status, the rules of size_status / size_to_litres.
SIZES_CTE = """sizes AS (
  SELECT *, CASE WHEN status = 'ok' THEN CASE unit WHEN 'OZ' THEN CAST(num AS DOUBLE) * 0.0295735
                                                   WHEN 'LT' THEN CAST(num AS DOUBLE)
                                                   WHEN 'ML' THEN CAST(num AS DOUBLE) / 1000.0
                                                   WHEN 'CT' THEN CAST(num AS DOUBLE) * 0.00001 END END AS litres
  FROM (SELECT *, CASE WHEN product_size IS NULL OR len(parts) <> 2 THEN 'error'
                       WHEN unit NOT IN ('OZ', 'LT', 'ML', 'CT') THEN 'unknown_unit'
                       WHEN NOT regexp_full_match(num, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'error'
                       ELSE 'ok' END AS status
        FROM (SELECT *, parts[1] AS num, parts[2] AS unit
              FROM (SELECT *, string_split(product_size, ' ') AS parts FROM products))))"""

# Per dump: does it pass the size gate (no unreadable size, none outside [0, 2] litres)?
VERDICTS_CTE = """verdicts AS (
  SELECT dumped_at, count(*) FILTER (WHERE status = 'error') = 0
                    AND count(*) FILTER (WHERE litres < 0 OR litres > 2) = 0 AS accepted
  FROM sizes GROUP BY dumped_at)"""

# The product lookup after every dump up to the latest has been processed:
# the rows of the last dump that passed the gate.
PRODUCT_LOOKUP_CTE = (
    f"{SIZES_CTE}, {VERDICTS_CTE}, "
    f"dim AS (SELECT {upc_sql()} AS upc_n, description FROM sizes WHERE dumped_at = "
    f"(SELECT max(dumped_at) FROM verdicts WHERE accepted AND dumped_at <= {LATEST_DUMP}))"
)


def product_transactions_sql(facts: str) -> str:
    return (
        f"WITH {PRODUCT_LOOKUP_CTE}, f AS ({facts}) "
        f"SELECT d.description AS product_description, TRY_CAST(f.price AS DECIMAL(10,2)) AS price, "
        f"f.units, f.visits, f.execution_date FROM f JOIN dim d ON f.upc = d.upc_n"
    )


# Parsed report fetches: validity, update text and time, typed fields.
REPORT_DOCS_CTE = """valid_json AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS jb FROM report_fetches),
objects AS (
  SELECT * EXCLUDE (jb), json_type(jb) = 'OBJECT' AS is_object,
         CASE WHEN json_type(jb) = 'OBJECT' THEN jb ELSE '{}' END AS doc
  FROM valid_json),
docs AS (
  SELECT *, CASE WHEN json_type(doc, '$.UpdateDate') = 'VARCHAR'
                 THEN json_extract_string(doc, '$.UpdateDate') END AS update_text
  FROM objects),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(update_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                 THEN try_strptime(update_text, '%d/%m/%Y %H:%M') END AS update_ts
  FROM docs),
reasoned AS (
  SELECT *, CASE WHEN http_status <> 200 THEN 'status' WHEN body IS NULL THEN 'no_body'
                 WHEN NOT is_object THEN 'not_json' WHEN update_text IS NULL THEN 'no_date'
                 WHEN update_ts IS NULL THEN 'bad_date' END AS reason
  FROM parsed)"""

REPORT_FIELDS_SQL = (
    "json_extract_string(doc, '$.AreaCode') AS AreaCode, json_extract_string(doc, '$.AreaName') AS AreaName, "
    + ", ".join(
        f"TRY_CAST(json_extract(doc, '$.{c}') AS BIGINT) AS {c}"
        for c in ["CasesTotal", "CasesNew", "InCare", "Recovered", "RecoveredNew", "Deaths", "DeathsNew"]
    )
    + ", TRY_CAST(json_extract(doc, '$.Source') AS STRUCT(agency VARCHAR, revision BIGINT)) AS Source"
    + ", json_extract_string(doc, '$.Notes') AS Notes"
)
