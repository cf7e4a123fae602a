"""Attach forecasts and classify stock-out and overstock risk.

Days of cover = stock / mean daily sales, half-even to 2 dp, +Infinity when
the mean is 0 or less. The bucket is the first match among Critical (cover
below the critical threshold), Warning (below warning) and Normal (up to and
including normal); anything else -- infinite or NULL cover too -- is
Overstock. ``stock_out_risk`` is forecast above stock, independent of the
bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import INF, half_even, strip_ws

KEY = ["store_id", "product_id"]

# Days-of-cover thresholds per category: (critical below, warning below,
# normal up to and including). Matching is exact and case-sensitive; any
# other category, or none, uses DEFAULT_THRESHOLDS.
CATEGORY_THRESHOLDS = {
    "Groceries": (2.0, 5.0, 14.0),
    "Clothing": (5.0, 12.0, 30.0),
    "Electronics": (5.0, 12.0, 30.0),
    "Toys": (5.0, 12.0, 30.0),
    "Furniture": (10.0, 25.0, 60.0),
}
DEFAULT_THRESHOLDS = (2.0, 5.0, 21.0)

BUCKETS = ["Critical", "Warning", "Normal", "Overstock"]


def threshold_columns(category: Column | None) -> dict[str, Column]:
    """critical_below, warning_below, normal_up_to for a category column.

    A constant ``when`` chain: Catalyst folds it into the projection, no join.
    """
    out = {}
    for i, name in enumerate(["critical_below", "warning_below", "normal_up_to"]):
        expr = F.lit(DEFAULT_THRESHOLDS[i])
        if category is not None:
            chain = None
            for cat, values in CATEGORY_THRESHOLDS.items():
                chain = (F.when(category == F.lit(cat), F.lit(values[i])) if chain is None
                         else chain.when(category == F.lit(cat), F.lit(values[i])))
            expr = chain.otherwise(F.lit(DEFAULT_THRESHOLDS[i]))
        out[name] = expr
    return out


def days_of_cover(stock: Column, mean_sales: Column) -> Column:
    """Stock / mean sales, half-even to 2 dp; +Infinity when the mean is <= 0."""
    return F.when(mean_sales <= 0, F.lit(INF)).otherwise(
        half_even(stock.cast("double") / mean_sales, 2))


def risk_bucket(cover: Column, critical: Column, warning: Column, normal: Column) -> Column:
    return (F.when(cover < critical, F.lit("Critical"))
            .when(cover < warning, F.lit("Warning"))
            .when(cover <= normal, F.lit("Normal"))
            .otherwise(F.lit("Overstock")))


def attach_forecast(features: DataFrame, forecast: DataFrame) -> DataFrame:
    """Left join the per-series forecast on stripped ids; none gives 0.

    The feature table is already hash-partitioned by the series key (its
    window), so only the forecast side is shuffled for this join.
    """
    fc = forecast.select(strip_ws("store_id").alias("store_id"),
                         strip_ws("product_id").alias("product_id"),
                         F.col("forecast_7_day_demand").alias("_fc"))
    out = features.join(fc, KEY, "left")
    return out.withColumns({
        "has_forecast": F.col("_fc").isNotNull(),
        "forecast_7_day_demand": F.coalesce(F.col("_fc"), F.lit(0.0)),
    }).drop("_fc")


def add_risk_columns(df: DataFrame) -> DataFrame:
    """Cover, thresholds, bucket and stock-out flag on every row."""
    category = F.col("category") if "category" in df.columns else None
    df = df.withColumns(threshold_columns(category))
    df = df.withColumn("inventory_cover_days",
                       days_of_cover(F.col("inventory_level"), F.col("rolling_7_day_avg_sales")))
    return df.withColumns({
        "risk_bucket": risk_bucket(F.col("inventory_cover_days"), F.col("critical_below"),
                                   F.col("warning_below"), F.col("normal_up_to")),
        "stock_out_risk": F.coalesce(
            F.col("forecast_7_day_demand") > F.col("inventory_level"), F.lit(False)),
    })


RISK_COLUMNS = ["ingest_seq", "store_id", "product_id", "date", "category",
                "inventory_level", "rolling_7_day_avg_sales", "forecast_7_day_demand",
                "has_forecast", "inventory_cover_days", "critical_below", "warning_below",
                "normal_up_to", "risk_bucket", "stock_out_risk", "holiday_or_promo_flag"]


def score_risk(features: DataFrame, forecast: DataFrame) -> DataFrame:
    """Risk table: every feature row with forecast, cover, thresholds and bucket.

    ``features`` must carry category, inventory level and the promo flag
    (the cleaned columns), besides the 7-row mean of sales.
    """
    return add_risk_columns(attach_forecast(features, forecast))
