"""Move spare stock between stores before anything is ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_transfers(actions: DataFrame) -> DataFrame:
    """Units that each store sends to each other one, per product.

    ``actions`` has one row per series with its bucket, quantity to reorder,
    stock, cover, warning threshold and mean sales. Stores short of a product
    (least cover first) take from stores with stock above their own warning
    level (most cover first). What no store can spare has a NULL ``from_store``.

    Needs and spare stock are laid end to end on one line of units per product.
    Between two neighbouring ends there is one taker and one giver, so a product
    costs one sort of its stores and no pair of stores is ever tried.
    """
    needs = F.col("risk_bucket").isin("Critical", "Warning") & (F.col("recommended_quantity") > 0)
    spare = F.floor(F.col("current_inventory") - F.col("warning_below") * F.col("rolling_7_day_avg_sales"))
    sides = actions.select(
        "product_id", "store_id", "inventory_cover_days", needs.alias("takes"),
        F.when(needs, F.col("recommended_quantity"))
        .when(F.col("risk_bucket").isin("Normal", "Overstock"), spare).cast("long").alias("size")).filter("size > 0")

    cover = F.col("inventory_cover_days")
    queue = Window.partitionBy("product_id", "takes").orderBy(
        F.when(F.col("takes"), cover).asc_nulls_last(), cover.desc_nulls_last(), "store_id")
    ends = sides.withColumn("end", F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, 0)))
    line = Window.partitionBy("product_id").orderBy("end", "takes")
    onwards = line.rowsBetween(0, Window.unboundedFollowing)

    def at_this_point(takes: bool):
        return F.first(F.when(F.col("takes") == takes, F.col("store_id")), ignorenulls=True).over(onwards)

    return ends.select("product_id", at_this_point(False).alias("from_store"), at_this_point(True).alias("to_store"),
                       (F.col("end") - F.lag("end", 1, 0).over(line)).alias("units")) \
        .filter("units > 0 and to_store is not null")
