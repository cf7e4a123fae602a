"""Supplied forecasts delivered by the planning system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import strip_ws

KEY = ["store_id", "product_id"]


def latest_run_per_series(runs: DataFrame) -> DataFrame:
    """The delivered row that holds each series' forecast: latest run_at, then the larger forecast_id.

    Rows without a forecast value are ignored; ids are stripped, case kept.
    A grouped ``max_by`` keeps the plan to one partial-then-final aggregate.
    """
    df = runs.filter(F.col("forecast_7_day_demand").isNotNull()).withColumns(
        {"store_id": strip_ws("store_id"), "product_id": strip_ws("product_id")})
    pick = F.max_by(F.struct("forecast_id", "forecast_7_day_demand", "model_used", "run_at"),
                    F.struct("run_at", "forecast_id"))
    return df.groupBy(*KEY).agg(pick.alias("_f")).select(*KEY, "_f.*")


def latest_supplied_forecast(runs: DataFrame) -> DataFrame:
    """Current forecast per series."""
    return latest_run_per_series(runs).select(*KEY, "forecast_7_day_demand", "model_used", "run_at")


def unmatched_forecast_counts(features: DataFrame, forecast: DataFrame) -> DataFrame:
    """Feature rows and series left without a forecast, and forecasts without series."""
    fc = forecast.select(strip_ws("store_id").alias("store_id"),
                         strip_ws("product_id").alias("product_id")).distinct() \
        .withColumn("_f", F.lit(True))
    per_series = features.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_rows")) \
        .withColumn("_s", F.lit(True))
    both = per_series.join(fc, KEY, "full_outer")
    return both.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("feature_rows"),
        F.coalesce(F.sum(F.when(F.col("_f").isNull(), F.col("_rows"))), F.lit(0))
        .cast("long").alias("rows_without_forecast"),
        F.count_if(F.col("_s").isNotNull()).cast("long").alias("series"),
        F.count_if(F.col("_s").isNotNull() & F.col("_f").isNull()).cast("long")
        .alias("series_without_forecast"),
        F.count_if(F.col("_f").isNotNull() & F.col("_s").isNull()).cast("long")
        .alias("forecasts_without_series"),
    )
