"""Investigation of store/product pairs: lookup, cover, risk, action, summary.

A set-oriented version of a per-pair investigation: every requested pair is
one row, so investigating n pairs is one projection over a join, whatever n.
Unless asked to, the investigation ignores category and promotions and works from
the rounded mean; its bucket can therefore differ from the risk table's for the
same pair.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import INF, half_even
from shelfwise.operators.actions import explanation, recommended_action
from shelfwise.operators.risk import DEFAULT_THRESHOLDS, days_of_cover, risk_bucket, threshold_columns

KEY = ["store_id", "product_id"]
NOT_AVAILABLE = "not_available"


def investigate(pairs: DataFrame, as_of: datetime, use_context: bool = False) -> DataFrame:
    """Investigate pairs carrying ``current_inventory``, ``mean_sales``,
    ``forecast`` and ``model_used`` (NULL forecast = none available).

    With ``use_context`` the pairs' ``category`` picks the thresholds and
    their ``holiday_or_promo_flag`` can turn a reorder into pre-stocking, so
    the investigation agrees with the risk table.
    """
    crit, warn, normal = (F.lit(v) for v in DEFAULT_THRESHOLDS)
    promo = None
    if use_context:
        t = threshold_columns(F.col("category"))
        crit, warn, normal = t["critical_below"], t["warning_below"], t["normal_up_to"]
        promo = F.col("holiday_or_promo_flag")
    df = pairs.withColumns({
        "avg_daily_sales": half_even(F.coalesce(F.col("mean_sales"), F.lit(0.0)), 2),
        "model_used": F.when(F.col("forecast").isNull(), F.lit(NOT_AVAILABLE))
        .otherwise(F.col("model_used")),
        "forecast_7_day_demand": F.coalesce(F.col("forecast"), F.lit(0.0)),
    })
    df = df.withColumn("inventory_cover_days",
                       days_of_cover(F.col("current_inventory"), F.col("avg_daily_sales")))
    df = df.withColumn("risk_bucket", risk_bucket(F.col("inventory_cover_days"), crit, warn, normal))
    df = df.withColumns({
        "stock_out_risk": F.col("forecast_7_day_demand") > F.col("current_inventory"),
        "recommended_action": recommended_action(F.col("risk_bucket"), promo),
    })
    return df.withColumns({
        "summary": explanation(F.col("product_id"), F.col("store_id"),
                               F.col("forecast_7_day_demand"), F.col("inventory_cover_days"),
                               F.col("risk_bucket"), F.col("recommended_action")),
        "approval_status": F.lit("pending"),
        "requested_at": F.lit(as_of).cast("timestamp_ntz"),
    })


TRACE_STEPS = ["get_inventory", "forecast_demand", "calculate_cover", "detect_risk",
               "recommend_action", "generate_summary", "request_approval"]


def _json(**cols):
    return F.to_json(F.struct(*[c.alias(k) for k, c in cols.items()]), {"ignoreNullFields": "false"})


def investigation_trace(investigated: DataFrame, as_of: datetime, n: int) -> DataFrame:
    """Audit records: one scan record plus seven step records per investigated pair.

    Each record holds the step's arguments and results as JSON objects.
    """
    c = F.col
    pair = dict(store_id=c("store_id"), product_id=c("product_id"))
    steps = [
        (_json(**pair), _json(current_inventory=c("current_inventory"),
                              avg_daily_sales=c("avg_daily_sales"))),
        (_json(**pair), _json(forecast_7_day_demand=c("forecast_7_day_demand"),
                              model_used=c("model_used"))),
        (_json(current_inventory=c("current_inventory"), avg_daily_sales=c("avg_daily_sales")),
         _json(inventory_cover_days=c("inventory_cover_days"))),
        (_json(inventory_cover_days=c("inventory_cover_days"),
               forecast_7_day_demand=c("forecast_7_day_demand"),
               current_inventory=c("current_inventory")),
         _json(risk_bucket=c("risk_bucket"), stock_out_risk=c("stock_out_risk"))),
        (_json(risk_bucket=c("risk_bucket"), stock_out_risk=c("stock_out_risk")),
         _json(recommended_action=c("recommended_action"))),
        (_json(product_id=c("product_id"), store_id=c("store_id"),
               forecast_7_day_demand=c("forecast_7_day_demand"),
               inventory_cover_days=c("inventory_cover_days"),
               risk_bucket=c("risk_bucket"), recommended_action=c("recommended_action")),
         _json(summary=c("summary"))),
        (_json(summary=c("summary")),
         _json(approval_status=c("approval_status"), requested_at=c("requested_at"))),
    ]
    records = F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
                 inp.alias("input"), out.alias("output"))
        for i, (name, (inp, out)) in enumerate(zip(TRACE_STEPS, steps))])
    per_pair = investigated.select("store_id", "product_id", F.inline(records))
    scan = investigated.agg(F.sort_array(F.collect_list(F.struct(
        "rank", "store_id", "product_id"))).alias("found")).select(
        F.lit(None).cast("string").alias("store_id"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(0).alias("step_no"), F.lit("find_top_risk_products").alias("step"),
        _json(n=F.lit(n)).alias("input"),
        F.to_json(F.struct(F.col("found").alias("top_risks"))).alias("output"))
    out = scan.unionByName(per_pair)
    return out.withColumn("logged_at", F.lit(as_of).cast("timestamp_ntz")).select(
        "store_id", "product_id", F.col("step_no").cast("int"), "step", "input", "output",
        "logged_at")


def _number_text(number: Column) -> Column:
    """Plain decimal with two places, rounded half-even; NULL stays NULL."""
    return F.when(F.abs(number) == F.lit(INF), F.lit("Infinity")).otherwise(
        F.format_string("%.2f", half_even(number, 2) + F.lit(0.0)))


def _json_text(value: Column) -> Column:
    """JSON of one value that is no DOUBLE."""
    return F.regexp_extract(F.to_json(F.array(value)), r"(?s)^\[(.*)\]$", 1)


def comparable_trace(investigated: DataFrame, as_of: datetime, n: int) -> DataFrame:
    """The records of ``investigation_trace`` with a fixed JSON layout.

    Fields have a set order, NULLs are written, DOUBLEs have two places (an
    endless cover is the text "Infinity"), and no white space stands outside
    strings. Two traces can thus be compared text by text.
    """
    c = F.col
    forecast, cover = _number_text(c("forecast_7_day_demand")), _number_text(c("inventory_cover_days"))
    summary = F.concat("product_id", F.lit(" in "), "store_id", F.lit(": forecast "), forecast, F.lit(", cover "),
                       cover, F.lit(" days, "), "risk_bucket", F.lit(", "), "recommended_action", F.lit("."))
    texts = {name: _json_text(c(name)) for name in (
        "store_id", "product_id", "current_inventory", "model_used", "risk_bucket", "stock_out_risk",
        "recommended_action", "approval_status")}
    texts |= {
        "avg_daily_sales": _number_text(c("avg_daily_sales")),
        "forecast_7_day_demand": forecast,
        "inventory_cover_days": F.when(cover == "Infinity", F.lit('"Infinity"')).otherwise(cover),
        "summary": _json_text(summary),
        "requested_at": _json_text(F.date_format("requested_at", "yyyy-MM-dd'T'HH:mm:ss")),
    }

    def record(*names: str) -> Column:
        fields = [F.concat(F.lit(f'"{name}":'), F.coalesce(texts[name], F.lit("null"))) for name in names]
        return F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))

    pair, stock, risk = ("store_id", "product_id"), ("current_inventory", "avg_daily_sales"), ("risk_bucket",
                                                                                              "stock_out_risk")
    fields = [
        (pair, stock),
        (pair, ("forecast_7_day_demand", "model_used")),
        (stock, ("inventory_cover_days",)),
        (("inventory_cover_days", "forecast_7_day_demand", "current_inventory"), risk),
        (risk, ("recommended_action",)),
        ((*pair, "forecast_7_day_demand", "inventory_cover_days", "risk_bucket", "recommended_action"), ("summary",)),
        (("summary",), ("approval_status", "requested_at")),
    ]
    records = F.array(*[
        F.struct(F.lit(k).alias("step_no"), F.lit(step).alias("step"), record(*given).alias("input"),
                 record(*found).alias("output"))
        for k, (step, (given, found)) in enumerate(zip(TRACE_STEPS, fields), start=1)])
    ranked = F.sort_array(F.collect_list(F.struct("rank", "product_id")))
    scan = investigated.agg(ranked.alias("top")).select(
        F.lit(None).cast("string").alias("store_id"), F.lit(None).cast("string").alias("product_id"),
        F.lit(0).alias("step_no"), F.lit("find_top_risk_products").alias("step"),
        F.lit(f'{{"n":{n}}}').alias("input"),
        F.to_json(F.struct(F.size("top").alias("found"), c("top.product_id").alias("products"))).alias("output"))
    return scan.unionByName(investigated.select(*pair, F.inline(records))) \
        .withColumn("logged_at", F.lit(as_of).cast("timestamp_ntz"))
