"""Streaming versions of the feed jobs.

Every sink write happens in ``foreachBatch`` and is idempotent for a given
micro-batch: appends skip lines already in the sink (anti-join on the line
number, restricted to the batch's line range so Parquet statistics prune the
read), and keyed results are merged by key. A micro-batch replayed after a
restart therefore neither loses nor repeats a row, and exactly-once follows
from the checkpointed source offsets. The dedup state is the sink table on
shared storage, not operator state held by executors.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import parse_day, strip_ws
from shelfwise.operators.upsert import merge_batch, replace_partitions
from shelfwise.session import shuffle_partitions
from shelfwise.sources.schema import STORE_DAILY, schema_of
from shelfwise.sources.tables import _exists, read_stage

# Lines of a batch that one task looks through for copies.
ROWS_PER_TASK = 500_000

# Sinks are always read with these schemas: a first write that was interrupted
# leaves a folder without data, from which no schema could be inferred.
CLEAN_LINES = schema_of(
    "ingest_seq bigint, date date, store_id string, product_id string, inventory_level bigint, "
    "units_sold bigint, price double, received_at timestamp_ntz")
ALERTS = schema_of(
    "ingest_seq bigint, store_id string, product_id string, date date, units_sold bigint, "
    "inventory_level bigint, shortfall bigint, received_at timestamp_ntz")
REVENUE = schema_of("store_id string, date date, units bigint, revenue double")
SNAPSHOT = schema_of(
    "store_id string, product_id string, date date, ingest_seq bigint, inventory_level bigint, "
    "units_sold bigint, price double")


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw feed as a stream of Parquet files dropped into ``source_dir``."""
    reader = spark.readStream.schema(STORE_DAILY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def valid_lines(feed: DataFrame) -> DataFrame:
    """Lines with a valid date, non-empty stripped ids and present, non-negative sales and stock."""
    df = feed.withColumns({"store_id": strip_ws("store_id"), "product_id": strip_ws("product_id"),
                           "date": parse_day("date")})
    return df.filter(F.col("date").isNotNull() & (F.length("store_id") > 0)
                     & (F.length("product_id") > 0) & (F.col("units_sold") >= 0)
                     & (F.col("inventory_level") >= 0))


def append_new_lines(spark: SparkSession, batch: DataFrame, sink_path: str,
                     key: str = "ingest_seq") -> None:
    """Append the batch's lines whose ``key`` is not yet in the sink (one copy each).

    Lines are dealt by key first, to more tasks the longer the batch is, so no
    task sorts a whole input file in search of copies.
    """
    tasks = ceil(batch.count() / ROWS_PER_TASK) or 1
    rows = batch.repartition(tasks, key).dropDuplicates([key]).persist()
    bounds = rows.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is not None:
        new = rows
        if _exists(spark, sink_path):
            seen = spark.read.schema(batch.schema).parquet(sink_path).select(key) \
                .filter(F.col(key).between(bounds["lo"], bounds["hi"]))
            new = rows.join(seen, key, "left_anti")
        new.write.mode("append").parquet(sink_path)
    rows.unpersist()


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def clean_feed_stream(spark: SparkSession, feed: DataFrame, sink_path: str, checkpoint: str,
                      available_now: bool = True):
    """Append valid, de-duplicated lines to the cleaned table; returns the StreamingQuery."""
    lines = valid_lines(feed).select(CLEAN_LINES.fieldNames())
    return _start(lines, lambda df, _id: append_new_lines(spark, df, sink_path), checkpoint,
                  available_now, "clean_feed")


def stockout_alert_stream(spark: SparkSession, feed: DataFrame, sink_path: str, checkpoint: str,
                          available_now: bool = True):
    """Append one alert per line whose sales exceeded opening stock."""
    alerts = valid_lines(feed).filter(F.col("units_sold") > F.col("inventory_level")) \
        .withColumn("shortfall", F.col("units_sold") - F.col("inventory_level")).select(ALERTS.fieldNames())
    return _start(alerts, lambda df, _id: append_new_lines(spark, df, sink_path), checkpoint,
                  available_now, "stockout_alerts")


def _revenue_batch(spark: SparkSession, batch: DataFrame, lines_path: str, results_path: str,
                   staging_path: str) -> None:
    """Merge accepted lines by (store, product, date), then recount the touched days.

    Both tables are partitioned by date, so only the days of the batch are
    read and replaced, each of them whole.
    """
    batch = batch.persist()
    days = merge_batch(spark, batch, lines_path, staging_path)
    batch.unpersist()
    if not days:
        return
    lines = spark.read.schema(batch.schema).parquet(lines_path).filter(F.col("date").isin(days))
    revenue = lines.groupBy("store_id", "date").agg(
        F.sum("units_sold").cast("long").alias("units"),
        F.sum(F.col("units_sold") * F.col("price")).alias("revenue"))
    # A day's figures are few rows but a folder of their own, so the days are dealt to all tasks.
    replace_partitions(revenue.repartition(shuffle_partitions(spark), "date"), results_path, "date")


def daily_revenue_stream(spark: SparkSession, feed: DataFrame, lines_path: str, results_path: str,
                         checkpoint: str, late_days: int = 3,
                         available_now: bool = True):
    """Units and revenue per store and day from lines received before day + ``late_days``.

    Lateness is judged on ``received_at`` against the business day, never on
    arrival order, so the result is the same for any batching. Corrections
    (a higher line number for the same store, product and day) replace the
    earlier line before revenue is summed. Merged days are staged below the
    checkpoint, so a batch that is repeated after a stop finds its own.
    """
    accepted = valid_lines(feed).filter(
        F.col("price").isNotNull()
        & (F.col("received_at") < F.date_add("date", late_days).cast("timestamp_ntz"))
    ).select("store_id", "product_id", "date", "ingest_seq", "received_at", "inventory_level",
             "units_sold", "units_ordered", "price", "holiday_or_promo_flag")
    return _start(accepted, lambda df, i: _revenue_batch(spark, df, lines_path, results_path,
                                                         f"{checkpoint}/staged/{i}"),
                  checkpoint, available_now, "daily_revenue")


def read_revenue(spark: SparkSession, results_path: str) -> DataFrame:
    return read_stage(spark, results_path, REVENUE, missing_ok=True)


def _snapshot_batch(spark: SparkSession, updates: DataFrame, snapshot_path: str,
                    staging_path: str, buckets: int) -> None:
    """Replace the snapshot rows of the updated series (bucketed by key hash).

    As in ``merge_batch``, a finished staging is used again when the batch is repeated.
    """
    updates = updates.withColumn("bucket", F.pmod(F.xxhash64("store_id", "product_id"), F.lit(buckets)))
    touched = [r[0] for r in updates.select("bucket").distinct().collect()]
    if not touched:
        return
    if not _exists(spark, f"{staging_path}/_SUCCESS"):
        merged = updates
        if _exists(spark, snapshot_path):
            current = spark.read.schema(updates.schema).parquet(snapshot_path).filter(F.col("bucket").isin(touched))
            merged = current.join(updates.select("store_id", "product_id"), ["store_id", "product_id"],
                                  "left_anti").unionByName(updates)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(staging_path)
    replace_partitions(spark.read.schema(updates.schema).parquet(staging_path), snapshot_path, "bucket")


def latest_snapshot_stream(spark: SparkSession, feed: DataFrame, snapshot_path: str,
                           checkpoint: str, buckets: int = 64,
                           available_now: bool = True):
    """Keep the newest line (date, then line number) per series in a snapshot table.

    A streaming aggregate holds one state row per series -- bounded by the
    number of series, not by lines -- and emits only changed series each
    micro-batch; those are upserted into the snapshot by key. A late line for
    an older date never wins against a newer one.
    """
    lines = valid_lines(feed)
    best = lines.groupBy("store_id", "product_id").agg(
        F.max_by(F.struct("date", "ingest_seq", "inventory_level", "units_sold", "price"),
                 F.struct("date", "ingest_seq")).alias("s")).select("store_id", "product_id", "s.*")
    writer = best.writeStream.outputMode("update").foreachBatch(
        lambda df, i: _snapshot_batch(spark, df, snapshot_path, f"{checkpoint}/staged/{i}", buckets)) \
        .option("checkpointLocation", checkpoint).queryName("latest_snapshot")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    return read_stage(spark, snapshot_path, SNAPSHOT, missing_ok=True)
