"""Streams over delivered sales rows.

The input is a folder into which deliveries land as Parquet files (with the
``movement`` columns); Spark's file source takes files oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_week_label
from shelfwise.plans.loads import conform_facts, label_weeks, week_range, weeks_frame
from shelfwise.schemas import EXPORT_COLUMNS, SALE_COLUMNS

#: First and last Wednesday that a label's two-digit year can name. Looking a label up among
#: all of them is much quicker than reading it as a date in every row.
LABEL_WEEKS = ("2000-01-05", "2099-12-30")
ARRIVAL = "struct<received_at:timestamp,batch_id:bigint>"


def read_deliveries(spark: SparkSession, landing_dir: str, schema: str, files_per_trigger: int) -> DataFrame:
    """The landing folder as a stream, ``files_per_trigger`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)


def _run(writer, checkpoint_dir: str) -> None:
    writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def stream_fact_load(spark: SparkSession, landing_dir: str, schema: str, fact_dir: str, quarantine_dir: str,
                     checkpoint_dir: str, files_per_trigger: int = 128) -> DataFrame:
    """Append arriving sales rows to the date-partitioned fact folder.

    Rows whose label names a week go to that week's partition (late rows too),
    conformed as the weekly load does; other rows go to the quarantine folder
    unchanged. Both sinks are exactly-once file sinks with their own
    checkpoints, so a restart neither loses nor repeats a delivery. Returns the
    fact rows loaded so far. Each micro-batch gathers a week's rows before it
    writes them, so late rows don't leave a file per task and week.
    """
    rows = read_deliveries(spark, landing_dir, schema, files_per_trigger)
    weeks = week_range(*LABEL_WEEKS)
    facts = conform_facts(label_weeks(spark, rows, weeks), keep=["execution_date"])
    facts = facts.hint("rebalance", "execution_date")
    _run(
        facts.writeStream.format("parquet").partitionBy("execution_date").option("path", fact_dir),
        f"{checkpoint_dir}/facts",
    )
    labels = F.broadcast(weeks_frame(spark, weeks))
    quarantined = rows.join(labels, rows.week_end_date == labels.label, "left_anti")
    _run(quarantined.writeStream.format("parquet").option("path", quarantine_dir), f"{checkpoint_dir}/quarantine")
    return spark.read.parquet(fact_dir)


def _emitted(rows: DataFrame, window_days: int) -> DataFrame:
    """Per sale, the arrivals to emit and the time of the last emitted one.

    ``rows`` holds arrivals (``arrived`` is true) and, of sales emitted earlier, the ``last`` time.
    All rows of a sale meet in one shuffle. Its hash comes first among the keys: sorting then
    seldom has to compare the other columns, many of which are the same in most sales.
    """
    sale = ["sale_hash", *SALE_COLUMNS]
    times = rows.withColumn("sale_hash", F.xxhash64(*SALE_COLUMNS)).repartition("sale_hash").groupBy(
        *sale, "arrived", "received_at"
    ).agg(F.min("batch_id").alias("batch_id"), F.max("last").alias("last"))
    sales = times.groupBy(*sale).agg(
        F.sort_array(F.collect_list(F.when(F.col("arrived"), F.struct("received_at", "batch_id")))).alias("arrivals"),
        F.max("last").alias("last"),
    )
    # Most sales arrive once and are new: they need no fold.
    folded = F.expr(f"""if(last is null and size(arrivals) = 1,
        named_struct('last', arrivals[0].received_at, 'emitted', arrivals),
        aggregate(arrivals, named_struct('last', last, 'emitted', cast(array() as array<{ARRIVAL}>)),
            (s, a) -> if(s.last is null or a.received_at > s.last + interval {window_days} days,
                         named_struct('last', a.received_at, 'emitted', s.emitted || array(a)), s)))""")
    return sales.select(*SALE_COLUMNS, folded.alias("f")).select(*SALE_COLUMNS, "f.last", "f.emitted")


def stream_first_deliveries(spark: SparkSession, landing_dir: str, schema: str, out_dir: str, checkpoint_dir: str,
                            window_days: int = 21, files_per_trigger: int = 128) -> DataFrame:
    """Drop repeated and re-sent deliveries of a sale from the stream.

    A row arriving within ``window_days`` after the last emitted row of the
    same sale (equal sale columns) is dropped; a later one is emitted and
    restarts the window. Copies of a sale are taken in (received_at,
    batch_id) order. Returns the emitted rows.

    Each micro-batch folds a sale's arrival times, starting from its last
    emitted one, and writes the emitted rows and the new last time under the
    batch's own folder, which the next batch reads. A replayed batch rewrites
    its folder, so a restart gives the same result. Every sale's first row is
    emitted whatever files it comes with, also when they arrive out of order.
    A sale leaves the state once a batch only holds arrivals more than
    ``window_days`` after its last emitted row.
    """
    rows = read_deliveries(spark, landing_dir, schema, files_per_trigger)

    def save(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SALE_COLUMNS, "received_at", "batch_id", F.lit(True).alias("arrived"), F.lit(None).cast("timestamp").alias("last"))
        if batch_id:
            oldest = batch.agg(F.min("received_at")).first()[0]
            live = spark.read.parquet(f"{out_dir}/batch={batch_id - 1}")
            if oldest is not None:
                live = live.where(F.col("last") >= F.lit(oldest) - F.expr(f"interval {window_days} days"))
            old = live.select(*SALE_COLUMNS, F.lit(False).alias("arrived"), "last")
            rows = rows.unionByName(old, allowMissingColumns=True)
        _emitted(rows, window_days).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    _run(rows.writeStream.foreachBatch(save), checkpoint_dir)
    return spark.read.parquet(out_dir).select(*EXPORT_COLUMNS, F.explode("emitted").alias("e")).select(
        *EXPORT_COLUMNS, "e.batch_id", "e.received_at"
    )


def stream_weekly_totals(spark: SparkSession, landing_dir: str, schema: str, out_dir: str, checkpoint_dir: str,
                         lateness_days: int = 14, files_per_trigger: int = 128) -> DataFrame:
    """Weekly unit totals from arriving rows, closing weeks by an event-time watermark.

    Event time is the week end read leniently (unreadable labels dropped).
    Each landing day is one arrival step: the watermark of a day is the
    greatest week end that landed on earlier days minus ``lateness_days``, and
    a row of an earlier week is dropped as late.

    Spark's own watermark advances once per micro-batch, so a trigger that
    catches up on many landing days would measure them all against one stale
    watermark. This job therefore carries the watermark itself: each
    micro-batch writes the greatest week end of each of its landing days to
    ``state/batch_id=N`` (one row per day reaches the driver) and its partial
    weekly totals to ``totals/batch_id=N``. Only days before a row's own count,
    so it makes no difference how a day's files fall into micro-batches. A
    replayed batch rewrites its own folders, so a restart gives the same
    result; the result is the sum of the partial totals.
    """
    import datetime as dt

    rows = (
        read_deliveries(spark, landing_dir, schema, files_per_trigger)
        .select(
            F.to_date("received_at").alias("day"),
            parse_week_label(F.col("week_end_date")).alias("week"), "units",
        )
        .where(F.col("week").isNotNull())
    )
    state_dir, totals_dir = f"{out_dir}/state", f"{out_dir}/totals"

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("day").agg(F.max("week").alias("max_week")).write.mode("overwrite").parquet(
            f"{state_dir}/batch_id={batch_id}"
        )
        seen = spark.read.parquet(state_dir).where(F.col("batch_id") <= batch_id)
        marks, running = [], None
        for day, top in sorted(map(tuple, seen.where("day is not null").groupBy("day").agg(F.max("max_week")).collect())):
            marks.append((day, running and running - dt.timedelta(days=lateness_days)))
            running = max(running or top, top)
        watermarks = spark.createDataFrame(marks, "day date, cutoff date")
        kept = batch.join(F.broadcast(watermarks), "day").where(
            F.col("cutoff").isNull() | (F.col("week") >= F.col("cutoff"))
        )
        kept.groupBy("week").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("units").alias("units")
        ).write.mode("overwrite").parquet(f"{totals_dir}/batch_id={batch_id}")

    _run(rows.writeStream.foreachBatch(save), checkpoint_dir)
    return spark.read.parquet(totals_dir).groupBy("week").agg(
        F.sum("rows").alias("rows"), F.coalesce(F.sum("units"), F.lit(0)).alias("units")
    )


def latest_updates(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The last written value of each key in an update-mode batch folder."""
    updates = spark.read.parquet(out_dir)
    values = [c for c in updates.columns if c not in keys + ["batch_id"]]
    last = F.max_by(F.struct(*values), F.col("batch_id"))
    return updates.groupBy(*keys).agg(last.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def stream_delivery_counts(spark: SparkSession, landing_dir: str, schema: str, out_dir: str, checkpoint_dir: str,
                           late_days: int = 7, files_per_trigger: int = 128) -> DataFrame:
    """Running counts per landing day: rows, distinct delivery batches, late rows.

    A late row's week end (read leniently) lies more than ``late_days`` before
    its landing day. Counts per day and delivery are kept in the state store across
    restarts; each micro-batch writes those it updated to its own folder, and the
    result sums the last update of each.
    """
    rows = read_deliveries(spark, landing_dir, schema, files_per_trigger).select(
        F.to_date("received_at").alias("received_date"), "batch_id",
        parse_week_label(F.col("week_end_date")).alias("week"),
    )
    late = F.date_diff(F.col("received_date"), F.col("week")) > late_days
    counts = rows.groupBy("received_date", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.withColumnRenamed("batch_id", "delivery").write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(save), checkpoint_dir)
    return latest_updates(spark, out_dir, ["received_date", "delivery"]).groupBy("received_date").agg(
        F.sum("rows").alias("rows"), F.count("delivery").alias("batches"), F.sum("late_rows").alias("late_rows")
    )
