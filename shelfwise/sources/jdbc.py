"""Relational source tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """Read every row of a database table.

    With a numeric ``partition_column`` and bounds, Spark issues
    ``num_partitions`` range queries in parallel (rows outside the bounds still
    land in the first and last ranges, so nothing is lost).
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=props,
    )


def jdbc_preview(spark: SparkSession, url: str, table: str, order_by: str, n: int = 10,
                 properties: dict | None = None) -> DataFrame:
    """The first ``n`` rows of a table in ``order_by`` order, limited in the database."""
    query = f"SELECT * FROM {table} ORDER BY {order_by} FETCH FIRST {int(n)} ROWS ONLY"
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
