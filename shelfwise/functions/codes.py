"""Product codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_upc(upc: Column) -> Column:
    """Drop the leading zeros of an all-digit code ('0071' -> '71', '000' -> '0').

    Spreadsheet and CSV tools read all-digit codes as numbers and lose their
    zeros, so both sides of a product join are normalised the same way. Codes
    with any other character are returned unchanged; null stays null.
    """
    return F.when(upc.rlike(r"^[0-9]+\z"), F.regexp_replace(upc, "^0+(?=[0-9])", "")).otherwise(upc)
