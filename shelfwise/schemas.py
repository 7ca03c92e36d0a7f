"""Declared schemas of the source exports and the warehouse tables.

Column order matters: table loads bind columns by position.
"""

from __future__ import annotations

# The twelve columns of the weekly sales export, in export order.
EXPORT_COLUMNS = [
    "week_end_date", "store_num", "upc", "units", "visits", "hhs",
    "spend", "price", "base_price", "feature", "display", "tpr_only",
]

# Header names of the sales CSV export, in the same order.
EXPORT_HEADER = [c.upper() for c in EXPORT_COLUMNS]

# Columns of a delivered sales row that identify a sale; the delivery columns
# batch_id and received_at are left out.
SALE_COLUMNS = EXPORT_COLUMNS + ["extra_1", "extra_2"]

# fact_transactions: (name, declared type); execution_date is the partition.
FACT_TRANSACTIONS = [
    ("week_end_date", "varchar(40)"), ("store_num", "int"), ("upc", "varchar(100)"),
    ("units", "int"), ("visits", "int"), ("hhs", "int"),
    ("spend", "decimal(38,2)"), ("price", "decimal(38,2)"), ("base_price", "decimal(38,2)"),
    ("feature", "int"), ("display", "int"), ("tpr_only", "int"),
]

# dim_product_lookup, bound by position to the product dump.
DIM_PRODUCT_LOOKUP = [
    ("upc", "string"), ("description", "string"), ("manufacturer", "string"),
    ("category", "string"), ("sub_category", "string"),
    ("product_size", "decimal(38,2)"),
]

# dim_store_lookup, bound by position to the store dump.
DIM_STORE_LOOKUP = [
    ("store_id", "int"), ("store_name", "varchar(100)"), ("address_city_name", "varchar(300)"),
    ("address_state_prov_code", "varchar(2)"), ("msa_code", "varchar(100)"),
    ("seg_value_name", "varchar(100)"), ("parking_space_qty", "decimal(38,2)"),
    ("sales_area_size_num", "int"), ("avg_weekly_baskets", "decimal(38,2)"),
]

# product_transactions; execution_date is the partition.
PRODUCT_TRANSACTIONS = [
    ("product_description", "string"), ("price", "decimal(10,2)"),
    ("units", "int"), ("visits", "int"),
]

PRODUCT_DUMP_COLUMNS = ["upc", "description", "manufacturer", "category", "sub_category", "product_size"]

STORE_DUMP_TYPES = [
    ("store_id", "bigint"), ("store_name", "string"), ("address_city_name", "string"),
    ("address_state_prov_code", "string"), ("msa_code", "string"), ("seg_value_name", "string"),
    ("parking_space_qty", "decimal(38,2)"), ("sales_area_size_num", "int"),
    ("avg_weekly_baskets", "decimal(38,2)"),
]

# Fields of a daily area report document and their table types.
REPORT_COUNT_FIELDS = [
    "CasesTotal", "CasesNew", "InCare", "Recovered", "RecoveredNew", "Deaths", "DeathsNew",
]
REPORT_SOURCE_TYPE = "struct<agency:string,revision:bigint>"
REPORT_TABLE = (
    [("UpdateDate", "date"), ("AreaCode", "string"), ("AreaName", "string")]
    + [(c, "bigint") for c in REPORT_COUNT_FIELDS]
    + [("Source", REPORT_SOURCE_TYPE), ("Notes", "string")]
)


def ddl(columns: list[tuple[str, str]]) -> str:
    """``name type, ...`` for CREATE TABLE or a reader schema."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def spark_type(declared: str) -> str:
    """The Spark storage type of a declared column type (varchar is string)."""
    return "string" if declared.startswith("varchar") else declared
