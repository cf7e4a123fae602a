"""Merge re-sent corrections into a daily table keyed by store, product and date.

The daily table is stored partitioned by date. A merge reads only the days a
batch touches (partition pruning), keeps the highest feed line per key, and
replaces just those days (dynamic partition overwrite). Because "highest line
wins" is associative and idempotent, merging the feed at once or in any
sequence of batches gives the same table, and re-merging a batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import parse_day, strip_ws
from shelfwise.sources.tables import _exists

DAILY_KEY = ["store_id", "product_id", "date"]
UPSERT_COLUMNS = ["store_id", "product_id", "date", "ingest_seq", "received_at",
                  "inventory_level", "units_sold", "units_ordered", "price",
                  "holiday_or_promo_flag"]


def correction_lines(raw: DataFrame) -> DataFrame:
    """Feed lines with a valid date and non-empty stripped ids, ids stripped."""
    df = raw.withColumns({"store_id": strip_ws("store_id"), "product_id": strip_ws("product_id"),
                          "date": parse_day("date")})
    return df.filter(F.col("date").isNotNull() & (F.length("store_id") > 0)
                     & (F.length("product_id") > 0)).select(UPSERT_COLUMNS)


def latest_line_per_key(lines: DataFrame) -> DataFrame:
    """One row per (store, product, date): the line with the highest ingest_seq.

    ``max_by`` aggregates partially before the shuffle, so many re-sent
    copies of one key collapse on the map side.
    """
    rest = [c for c in lines.columns if c not in DAILY_KEY]
    pick = F.max_by(F.struct(*rest), F.col("ingest_seq"))
    return lines.groupBy(*DAILY_KEY).agg(pick.alias("_l")).select(*DAILY_KEY, "_l.*")


def merge_batch(spark: SparkSession, batch: DataFrame, table_path: str, staging_path: str) -> list:
    """Upsert ``batch`` (already valid lines) into the table partitioned by date.

    Only the days that the batch touches are read and replaced; they are
    returned. The merged days are staged first. A merge that was interrupted
    can be repeated with the same ``staging_path``: a finished staging is used
    again, so nothing is lost even if the table's days were half replaced.
    """
    days = [r[0] for r in batch.select("date").distinct().collect()]
    if not days:
        return days
    if not _exists(spark, table_path):
        # First merge: nothing to combine with, so the table is written directly.
        write_days(latest_line_per_key(batch), table_path)
        return days
    if not _exists(spark, f"{staging_path}/_SUCCESS"):
        current = spark.read.schema(batch.schema).parquet(table_path).filter(F.col("date").isin(days))
        write_days(latest_line_per_key(current.unionByName(batch)), staging_path)
    replace_partitions(spark.read.schema(batch.schema).parquet(staging_path), table_path, "date")
    return days


def write_days(df: DataFrame, path: str) -> None:
    """Write rows by date; small days get one file, large ones are split over tasks."""
    df.hint("rebalance", F.col("date")).write.mode("overwrite").partitionBy("date").parquet(path)


def replace_partitions(df: DataFrame, table_path: str, part: str) -> None:
    """Overwrite only the partitions of ``table_path`` that ``df`` holds."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(table_path)


def read_daily(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(UPSERT_COLUMNS)
