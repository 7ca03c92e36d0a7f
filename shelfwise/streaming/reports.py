"""Report fetches streamed into the report table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.reports import document_columns, parse_fetches

FETCH_SCHEMA = "fetch_id long, fetched_at timestamp, url string, http_status int, body string"


def stream_report_load(spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, files_per_trigger: int = 128) -> DataFrame:
    """Parse each arriving fetch once; append valid reports, quarantine the rest.

    Valid reports (status 200, one JSON object, a real day-first UpdateDate)
    go to ``table_dir`` with UpdateDate as a date; the others go to
    ``quarantine_dir`` with their reason. Both are exactly-once file sinks.
    Returns the loaded reports.
    """
    parsed = parse_fetches(
        spark.readStream.schema(FETCH_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    )
    valid = parsed.where(F.col("reason").isNull()).select(
        "fetch_id", "fetched_at", F.to_date("update_ts").alias("UpdateDate"), *document_columns()
    )
    invalid = parsed.where(F.col("reason").isNotNull()).select(
        "fetch_id", "fetched_at", "url", "http_status", "body", "reason"
    )
    for df, path, name in ((valid, table_dir, "reports"), (invalid, quarantine_dir, "quarantine")):
        (
            df.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .trigger(availableNow=True).start().awaitTermination()
        )
    return spark.read.parquet(table_dir)
