"""Jobs that publish the daily table in versions and keep sales figures current with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.published import current_figures, publish_lines, refresh_figures, version_changes
from shelfwise.operators.upsert import correction_lines
from shelfwise.plans.sql_common import PARSED_DAY_SQL
from shelfwise.session import new_run_dir
from shelfwise.sources.tables import read_input
from shelfwise.streaming.feed_streams import valid_lines


def lines_by_month(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Store lines in a folder for each ``received_month``, so that each version reads its own month only."""
    path = f"{new_run_dir(spark, 'received_lines')}/lines"
    lines.hint("rebalance", F.col("received_month")).write.partitionBy("received_month").parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def daily_table_versions(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Publish the corrected daily table once for each month of deliveries, and tell what each version changed."""
    path = table_path or f"{new_run_dir(spark, 'daily_versions')}/daily"
    feed = read_input(spark, root, "store_daily")
    month = F.trunc(F.col("received_at").cast("date"), "month")
    lines = lines_by_month(spark, correction_lines(feed).withColumn("received_month", month))
    for first, in feed.select(month).distinct().orderBy(month).collect():
        publish_lines(spark, path, lines.where(F.col("received_month") == F.lit(first)), str(first))
    return version_changes(spark, path).select(
        F.col("label").cast("date").alias("version"), "rows", "added", "changed", "units")


def take_sales_delivery(spark: SparkSession, delivery: DataFrame, folder: str) -> DataFrame:
    """Merge newly delivered feed lines, which may repeat, and return the sales figures as they are now."""
    publish_lines(spark, f"{folder}/daily", valid_lines(delivery))
    refresh_figures(spark, f"{folder}/daily", f"{folder}/figures")
    return current_figures(spark, f"{folder}/figures")


def kpis_kept_current(spark: SparkSession, root: str, folder: str | None = None, deliveries: int = 3) -> DataFrame:
    """Sales figures by total, day, week, month, store, product and promotion, after the feed came in ``deliveries``."""
    folder = folder or new_run_dir(spark, "sales_figures")
    feed = read_input(spark, root, "store_daily")
    low, high = feed.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    number = F.floor((F.col("ingest_seq") - F.lit(low or 0)) * deliveries / F.lit((high or 0) - (low or 0) + 1))
    for k in range(deliveries):
        figures = take_sales_delivery(spark, feed.where(number == k), folder)
    return figures


_LINES = ("SELECT regexp_replace(store_id, '^\\s+|\\s+$', '', 'g') AS store_id, "
          "regexp_replace(product_id, '^\\s+|\\s+$', '', 'g') AS product_id, " + PARSED_DAY_SQL + " AS date, "
          "ingest_seq, received_at, inventory_level, units_sold, price, holiday_or_promo_flag FROM store_daily")

DAILY_TABLE_VERSIONS_SQL = (
    "WITH v AS (SELECT DISTINCT * FROM (" + _LINES + ") WHERE date IS NOT NULL AND length(store_id) > 0 AND length(product_id) > 0), "
    "m AS (SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS version FROM store_daily), "
    "s AS (SELECT version, store_id, product_id, date, max({'seq': ingest_seq, 'units': units_sold}) AS line "
    "FROM m LEFT JOIN v ON received_at < version + INTERVAL 1 MONTH GROUP BY ALL), "
    "p AS (SELECT *, lag(line.seq) OVER (PARTITION BY store_id, product_id, date ORDER BY version) AS before FROM s) "
    "SELECT version, count(store_id) AS rows, count(*) FILTER (store_id IS NOT NULL AND before IS NULL) AS added, "
    "count(*) FILTER (before <> line.seq) AS changed, CAST(coalesce(sum(line.units), 0) AS BIGINT) AS units FROM p GROUP BY version")

KPIS_KEPT_CURRENT_SQL = (
    "WITH v AS (SELECT DISTINCT * FROM (" + _LINES + ") WHERE date IS NOT NULL AND length(store_id) > 0 AND length(product_id) > 0 "
    "AND units_sold >= 0 AND inventory_level >= 0 QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY store_id, product_id, date)), "
    "c AS (SELECT units_sold AS u, price AS p, unnest([{'level': 'total', 'value': 'ALL'}, {'level': 'day', 'value': strftime(date, '%Y-%m-%d')}, "
    "{'level': 'week', 'value': strftime(date_trunc('week', date), '%Y-%m-%d')}, "
    "{'level': 'month', 'value': strftime(date_trunc('month', date), '%Y-%m-%d')}, {'level': 'store', 'value': store_id}, "
    "{'level': 'product', 'value': product_id}, "
    "{'level': 'promotion', 'value': CASE WHEN holiday_or_promo_flag = 1 THEN 'Promotion' ELSE 'Regular' END}]) AS l FROM v) "
    "SELECT l.level AS level, l.value AS value, count(*) AS lines, CAST(sum(u) AS BIGINT) AS units, "
    "coalesce(sum(u * p), 0) AS revenue, avg(p) AS mean_price FROM c GROUP BY ALL")
