"""Sales delivered more than once.

A sale is identified by all its columns except the delivery columns
(batch_id, received_at); nulls compare equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import EXPORT_COLUMNS, SALE_COLUMNS

#: About so many delivered rows are compared by one task, as long as DIRECT_TASKS are enough for that.
TASK_ROWS = 250_000

#: Tasks that deal rows to more than so many others sort all they have read in memory first
#: (the default of spark.shuffle.sort.bypassMergeThreshold); up to it they write rows straight out.
DIRECT_TASKS = 200

#: One task compares about so many rows at most; larger tables get more than DIRECT_TASKS.
MOST_TASK_ROWS = 2_000_000


def _spread(movement: DataFrame) -> DataFrame:
    """Rows dealt by sale to as many tasks as their number asks for, so that neither reading nor comparing takes much memory."""
    rows = movement.count()
    tasks = max(min(-(-rows // TASK_ROWS), DIRECT_TASKS), -(-rows // MOST_TASK_ROWS), 2)
    return movement.repartition(tasks, *SALE_COLUMNS)


def distinct_sales(movement: DataFrame) -> DataFrame:
    """One row per distinct sale (the export columns, delivery columns dropped).

    This is a hash aggregate on every sale column: the shuffle is spread by the
    whole row, so no hot product or store lands in a single task. Few rows repeat,
    so they are spread before they are compared: no task that reads a file has to
    hold the file's sales to find the few copies among them.
    """
    return _spread(movement.select(*SALE_COLUMNS)).distinct()


def first_deliveries(movement: DataFrame) -> DataFrame:
    """Collapse repeated deliveries to one row per sale.

    ``first_received_at`` is the earliest delivery, ``batch_id`` that of the
    earliest delivery (smallest id among ties) and ``deliveries`` the number of
    delivered rows of the sale. Rows are spread first, as in :func:`distinct_sales`.
    """
    first = F.min(F.struct("received_at", "batch_id"))
    return (
        _spread(movement)
        .groupBy(*SALE_COLUMNS)
        .agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
        .select(
            *EXPORT_COLUMNS,
            F.col("first.batch_id").alias("batch_id"),
            F.col("first.received_at").alias("first_received_at"),
            "deliveries",
        )
    )
