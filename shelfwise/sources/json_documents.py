"""Whole JSON documents (one object per file) as rows whose columns are the fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_json_documents(spark: SparkSession, path: str | list[str], schema: str | None = None) -> DataFrame:
    """One row per document; keys become columns (nested objects stay structs).

    With ``schema`` the fields are typed as given and missing keys are null;
    without it Spark infers the types (columns sorted by name).
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
