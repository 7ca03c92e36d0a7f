"""Store dump analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The store segments a clean dump uses, spelled exactly.
SEGMENTS = ["UPSCALE", "MAINSTREAM", "VALUE"]


def store_code_anomalies(stores: DataFrame) -> DataFrame:
    """Store rows whose values a table load would change or reject.

    ``problems`` is the sorted list of: state_length, state_case, state_null,
    segment, name_spaces, name_length, id_repeated.
    """
    state, seg, name = F.col("address_state_prov_code"), F.col("seg_value_name"), F.col("store_name")
    # Rows per id come from an aggregate joined back (null-safe), so an id
    # repeated in many rows never gathers them all in one window partition.
    per_id = stores.groupBy("store_id").agg(F.count(F.lit(1)).alias("_id_rows"))
    stores = stores.join(per_id, stores.store_id.eqNullSafe(per_id.store_id), "left").select(
        stores["*"], per_id["_id_rows"]
    )
    repeated = F.col("_id_rows") > 1
    checks = [
        ("state_length", F.length(state) != 2),
        ("state_case", state.rlike(r"\p{Ll}")),
        ("state_null", state.isNull()),
        ("segment", ~F.coalesce(seg.isin(*SEGMENTS), F.lit(False))),
        ("name_spaces", name.rlike(r"^\s|\s$")),
        ("name_length", F.length(name) > 100),
        ("id_repeated", repeated),
    ]
    problems = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks])))
    return (
        stores.select("store_id", "store_name", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


STORE_CODE_ANOMALIES_SQL = """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY store_id) AS n FROM stores),
p AS (SELECT store_id, store_name, list_sort(list_filter([
        CASE WHEN length(address_state_prov_code) <> 2 THEN 'state_length' END,
        CASE WHEN regexp_matches(address_state_prov_code, '[a-z]') THEN 'state_case' END,
        CASE WHEN address_state_prov_code IS NULL THEN 'state_null' END,
        CASE WHEN seg_value_name IS NULL OR seg_value_name NOT IN ('UPSCALE', 'MAINSTREAM', 'VALUE') THEN 'segment' END,
        CASE WHEN regexp_matches(store_name, '^\\s|\\s$') THEN 'name_spaces' END,
        CASE WHEN length(store_name) > 100 THEN 'name_length' END,
        CASE WHEN n > 1 THEN 'id_repeated' END], lambda x: x IS NOT NULL)) AS problems
      FROM s)
SELECT * FROM p WHERE len(problems) > 0
"""
