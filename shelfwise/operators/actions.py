"""Recommended actions, reorder quantities and explanations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import INF, half_even

# Action texts per risk bucket.
REORDER_URGENTLY = "Reorder urgently"
REPLENISH = "Replenish / monitor"
PRE_STOCK = "Pre-stock before promotion/holiday"
NO_ACTION = "No action"
REVIEW_STOCK = "Review stock / consider markdown"
REDUCE_REPLENISHMENT = "Reduce replenishment"
REVIEW_MARKDOWN = "Review markdown"


def recommended_action(bucket: Column, promo_flag: Column | None = None,
                       demand_trend: Column | None = None) -> Column:
    """Action for a bucket; a promo day pre-stocks Critical and Warning rows.

    A NULL promo flag counts as no promotion. A ``decreasing`` demand trend
    turns the Overstock action into reduced replenishment.
    """
    promo = (F.coalesce(promo_flag, F.lit(0)) == 1) if promo_flag is not None else F.lit(False)
    overstock = F.lit(REVIEW_STOCK)
    if demand_trend is not None:
        overstock = F.when(demand_trend == F.lit("decreasing"), F.lit(REDUCE_REPLENISHMENT)) \
            .otherwise(F.lit(REVIEW_STOCK))
    return (F.when(bucket.isin("Critical", "Warning") & promo, F.lit(PRE_STOCK))
            .when(bucket == "Critical", F.lit(REORDER_URGENTLY))
            .when(bucket == "Warning", F.lit(REPLENISH))
            .when(bucket == "Overstock", overstock)
            .otherwise(F.lit(NO_ACTION)))


def reorder_quantity(forecast: Column, stock: Column) -> Column:
    """max(0, forecast - stock rounded half-even to an integer), as LONG."""
    return F.greatest(F.lit(0.0), half_even(forecast - stock, 0)).cast("long")


def batch_stamp(as_of: datetime) -> str:
    return as_of.strftime("%Y%m%d%H%M%S")


def add_recommendations(risk: DataFrame, as_of: datetime) -> DataFrame:
    """Action, quantity, approval flag, pending status and batch action id per risk row."""
    promo = F.col("holiday_or_promo_flag") if "holiday_or_promo_flag" in risk.columns else None
    trend = F.col("demand_trend") if "demand_trend" in risk.columns else None
    bucket = F.col("risk_bucket")
    return risk.withColumns({
        "action_id": F.concat_ws("_", "store_id", "product_id", F.lit(batch_stamp(as_of))),
        "current_inventory": F.col("inventory_level"),
        "recommended_action": recommended_action(bucket, promo, trend),
        "recommended_quantity": reorder_quantity(F.col("forecast_7_day_demand"),
                                                 F.col("inventory_level")),
        "approval_required": bucket.isin("Critical", "Warning"),
        "approval_status": F.lit("pending"),
    })


ACTION_COLUMNS = ["ingest_seq", "date", "action_id", "store_id", "product_id",
                  "forecast_7_day_demand", "current_inventory", "inventory_cover_days",
                  "risk_bucket", "recommended_action", "recommended_quantity",
                  "approval_required", "approval_status"]


def buffered_action_plan(risk: DataFrame) -> DataFrame:
    """Dashboard plan: Critical, Warning and Overstock rows with a 1.5x buffer.

    Quantity = floor(max(1.5 forecast - stock, 0)) for Critical and Warning,
    0 for Overstock; id = store_product; status 'Pending'.
    """
    bucket = F.col("risk_bucket")
    qty = F.floor(F.greatest(F.lit(1.5) * F.col("forecast_7_day_demand")
                             - F.col("inventory_level"), F.lit(0.0))).cast("long")
    return risk.filter(bucket.isin("Critical", "Warning", "Overstock")).select(
        "ingest_seq",
        F.concat_ws("_", "store_id", "product_id").alias("action_id"),
        "store_id", "product_id", "risk_bucket",
        F.when(bucket == "Critical", F.lit(REORDER_URGENTLY))
        .when(bucket == "Warning", F.lit(REPLENISH))
        .otherwise(F.lit(REVIEW_MARKDOWN)).alias("recommended_action"),
        F.when(bucket == "Overstock", F.lit(0).cast("long")).otherwise(qty)
        .alias("recommended_quantity"),
        F.lit("Pending").alias("approval_status"))


def cover_text(cover: Column) -> Column:
    """Cover with 2 decimals, or 'unlimited' when infinite."""
    return F.when(cover == F.lit(INF), F.lit("unlimited")).otherwise(
        F.format_string("%.2f", cover))


# Wording of the one-sentence explanation (product, store, forecast, cover,
# bucket, action).
EXPLANATION_TEMPLATE = ("Product %s at store %s has a forecast demand of %s units and %s days of "
                        "stock cover, so it is rated %s; recommended action: %s.")


def explanation(product: Column, store: Column, forecast: Column, cover: Column,
                bucket: Column, action: Column) -> Column:
    """One readable sentence naming product, store, forecast, cover, bucket and action.

    The forecast is rounded half-even to one decimal before it is formatted,
    so the text never depends on how a formatter breaks ties.
    """
    return F.format_string(EXPLANATION_TEMPLATE, product, store,
                           F.format_string("%.1f", half_even(forecast, 1)),
                           cover_text(cover), bucket, action)
