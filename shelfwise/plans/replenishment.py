"""Replenishment jobs: cleaned feed -> features -> risk -> actions -> investigation.

The daily run writes each stage as Parquet and reads it back for the next
stage, so every stage is a restart point and lineage stays short.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import INF, half_even, strip_ws
from shelfwise.operators.actions import (ACTION_COLUMNS, EXPLANATION_TEMPLATE, add_recommendations,
                                         buffered_action_plan, explanation, recommended_action)
from shelfwise.operators.cleaning import clean_standard, label_encode
from shelfwise.operators.features import FEATURE_CODE_COLUMNS, FEATURE_COLUMNS, add_features, latest_per_series, mark_latest
from shelfwise.operators.forecasts import latest_supplied_forecast, unmatched_forecast_counts
from shelfwise.operators.investigation import NOT_AVAILABLE, comparable_trace, investigate, investigation_trace
from shelfwise.operators.risk import RISK_COLUMNS, add_risk_columns, attach_forecast
from shelfwise.plans.sql_common import (CLEANED_CTE, FEATURES_CTE, LATEST_FORECAST_CTE,
                                        LATEST_RISK_CTE, RISK_CTE, rnd)
from shelfwise.session import new_run_dir, shared_root
from shelfwise.sources.schema import CLEANED_DAILY, LATEST_FORECAST
from shelfwise.sources.tables import read_input, read_stage, write_stage

KEY = ["store_id", "product_id"]
# Batch time used when a caller gives none; ids and request times derive from it.
DEFAULT_AS_OF = datetime(2024, 1, 1, 0, 0, 0)


# ------------------------------------------------------------ table readers

def cleaned_daily(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed after standard cleaning."""
    return clean_standard(read_input(spark, root, "store_daily"))


def supplied_forecast(spark: SparkSession, root: str) -> DataFrame:
    return latest_supplied_forecast(read_input(spark, root, "forecast_runs"))


def feature_rows(spark: SparkSession, root: str, encode: bool = True) -> DataFrame:
    """Feature rows with every cleaned column kept alongside.

    With codes, the cleaned table is read twice (code dictionary, then the
    features), so it is checkpointed once to the shared folder first.
    """
    cleaned = cleaned_daily(spark, root)
    if encode:
        shared_root(spark)
        cleaned = cleaned.checkpoint(eager=True)
    return add_features(cleaned, encode=encode)


def risk_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every feature row with forecast, cover, thresholds, bucket and flag."""
    features = feature_rows(spark, root, encode=False)
    return add_risk_columns(attach_forecast(features, supplied_forecast(spark, root)))


def latest_risk_rows(spark: SparkSession, root: str) -> DataFrame:
    """Risk of each series' latest feature row only (greatest date, then line)."""
    latest = latest_per_series(feature_rows(spark, root, encode=False))
    return add_risk_columns(attach_forecast(latest, supplied_forecast(spark, root)))


# ------------------------------------------------------------------- jobs

def _written(spark: SparkSession, df: DataFrame, job: str, out_path: str | None) -> DataFrame:
    """Write a job's table, by default to a fresh folder, and read it back."""
    out = out_path or f"{new_run_dir(spark, job)}/{job}"
    write_stage(df, out)
    return read_stage(spark, out, df.schema)


def build_features(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the main feature table."""
    return _written(spark, feature_rows(spark, root).select(FEATURE_COLUMNS), "features", out_path)


def build_resent_features(spark: SparkSession, root: str, out_path: str | None = None,
                          block_rows: int = 100_000) -> DataFrame:
    """Write the main feature table of the feed whose corrections make single series very long.

    Series are cut into blocks, so none has to fit into one task.
    """
    cleaned = clean_standard(read_input(spark, root, "resent_daily"))
    features = add_features(cleaned, block_rows=block_rows).select(FEATURE_COLUMNS)
    return _written(spark, features, "resent_features", out_path)


def score_risk(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the risk table, and beside it the number of rows and series without a forecast."""
    out = out_dir or new_run_dir(spark, "risk")
    write_stage(risk_rows(spark, root).select(RISK_COLUMNS), f"{out}/risk")
    risk = spark.read.parquet(f"{out}/risk")
    write_stage(unmatched_forecast_counts(risk, supplied_forecast(spark, root)), f"{out}/unmatched")
    return risk


def recommend_actions(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                      out_path: str | None = None) -> DataFrame:
    """Write the action table: each risk row with its recommended action."""
    actions = add_recommendations(risk_rows(spark, root), as_of).select(ACTION_COLUMNS)
    return _written(spark, actions, "actions", out_path)


DAILY_RUN_COLUMNS = ["action_id", "store_id", "product_id", "date", "forecast_7_day_demand",
                     "current_inventory", "inventory_cover_days", "risk_bucket",
                     "recommended_action", "recommended_quantity", "approval_required",
                     "approval_status"]


def daily_actions(cleaned: DataFrame, forecast: DataFrame, as_of: datetime) -> DataFrame:
    """Today's action per series from cleaned rows and the current forecast."""
    latest = latest_per_series(add_features(cleaned, encode=False))
    risk = add_risk_columns(attach_forecast(latest, forecast))
    return add_recommendations(risk, as_of)


def daily_replenishment_run(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    """Raw feed and forecast runs to today's action per series, writing every stage.

    Stages (all overwritten, never appended): cleaned, features (with the
    latest row of each series marked), forecast, risk (latest rows), actions,
    and the quality report as JSON. The returned
    table is read back from the written action stage.
    """
    from shelfwise.operators.quality import quality_report

    out = (out_dir or new_run_dir(spark, "daily_replenishment_run")).rstrip("/")
    runs = read_input(spark, root, "forecast_runs")

    write_stage(cleaned_daily(spark, root), f"{out}/cleaned")
    cleaned = read_stage(spark, f"{out}/cleaned", CLEANED_DAILY)
    # Latest rows are marked while each series is together, before the codes are joined.
    features, _ = label_encode(mark_latest(add_features(cleaned, encode=False)), FEATURE_CODE_COLUMNS)
    write_stage(features, f"{out}/features")
    write_stage(latest_supplied_forecast(runs), f"{out}/forecast")
    forecast = read_stage(spark, f"{out}/forecast", LATEST_FORECAST)
    features = spark.read.parquet(f"{out}/features")
    latest = latest_per_series(features.drop(
        "category_encoded", "region_encoded", "weather_condition_encoded", "seasonality_encoded"))
    risk = add_risk_columns(attach_forecast(latest, forecast))
    write_stage(risk, f"{out}/risk")
    write_stage(add_recommendations(spark.read.parquet(f"{out}/risk"), as_of)
                .select(DAILY_RUN_COLUMNS), f"{out}/actions")
    quality_report(spark, cleaned, json_path=f"{out}/quality_report", materialize=False)
    return spark.read.parquet(f"{out}/actions")


def stored_cleaned_daily(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned feed from a fresh stage table, for jobs that read it more than once."""
    out = f"{new_run_dir(spark, 'cleaned')}/cleaned"
    write_stage(cleaned_daily(spark, root), out)
    return read_stage(spark, out, CLEANED_DAILY)


def daily_replenishment(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                        cleaned: DataFrame | None = None) -> DataFrame:
    """The daily run's result without writing stages (same rows), from ``cleaned`` if it is given."""
    return daily_actions(cleaned_daily(spark, root) if cleaned is None else cleaned, supplied_forecast(spark, root),
                         as_of).select(DAILY_RUN_COLUMNS)


# ------------------------------------------------------------ investigation

INVESTIGATION_COLUMNS = ["store_id", "product_id", "current_inventory", "avg_daily_sales",
                         "forecast_7_day_demand", "model_used", "inventory_cover_days",
                         "risk_bucket", "stock_out_risk", "recommended_action", "summary",
                         "approval_status"]


def top_risk_pairs(latest_risk: DataFrame, n: int) -> DataFrame:
    """The n Critical/Warning series with least cover, ties by store then product."""
    order = ["inventory_cover_days", "store_id", "product_id"]
    top = latest_risk.filter(F.col("risk_bucket").isin("Critical", "Warning")) \
        .orderBy(*order).limit(n)
    # Ranking runs over the n rows left after the top-k, never over the table.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _investigated_top(spark: SparkSession, root: str, n: int, as_of: datetime) -> DataFrame:
    top = top_risk_pairs(latest_risk_rows(spark, root), n).select(
        "rank", *KEY, F.col("inventory_level").alias("current_inventory"),
        F.col("rolling_7_day_avg_sales").alias("mean_sales"))
    # Stored, so that its n rows pick the forecasts without a second ranking.
    top = _written(spark, top, "top_risks", None)
    fc = supplied_forecast(spark, root).select(
        *KEY, F.col("forecast_7_day_demand").alias("forecast"), "model_used")
    fc = fc.join(F.broadcast(top.select(*KEY)), KEY, "left_semi")
    return investigate(top.join(fc, KEY, "left"), as_of)


def investigate_top_risks(spark: SparkSession, root: str, n: int = 5,
                          as_of: datetime = DEFAULT_AS_OF,
                          trace_dir: str | None = None) -> DataFrame:
    """Flagship: the n series closest to running out, each investigated.

    The step trace of every investigation is written to ``trace_dir``, by
    default a fresh folder.
    """
    out = new_run_dir(spark, "investigations")
    write_stage(_investigated_top(spark, root, n, as_of), f"{out}/top")
    inv = spark.read.parquet(f"{out}/top")
    write_stage(investigation_trace(inv, as_of, n), trace_dir or f"{out}/trace")
    return inv.select("rank", *INVESTIGATION_COLUMNS, "requested_at")


def decision_trace(spark: SparkSession, root: str, n: int = 5,
                   as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Audit table of the flagship: a scan record plus seven step records per pair."""
    return investigation_trace(_investigated_top(spark, root, n, as_of), as_of, n)


def comparable_decision_trace(spark: SparkSession, root: str, n: int = 5, as_of: datetime = DEFAULT_AS_OF,
                              out_path: str | None = None) -> DataFrame:
    """Write the flagship's audit table with JSON texts that are equal whenever their values are."""
    top = _written(spark, _investigated_top(spark, root, n, as_of), "investigated", None)
    return _written(spark, comparable_trace(top, as_of, n), "trace", out_path)


def investigate_keys(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Investigate every distinct pair named by the forecast runs.

    Pairs with no feed rows get zero stock and sales (hence Overstock) and
    ``has_history`` false; pairs without a non-NULL forecast get 0 and
    'not_available'.
    """
    runs = read_input(spark, root, "forecast_runs")
    keys = runs.select(strip_ws("store_id").alias("store_id"),
                       strip_ws("product_id").alias("product_id")).distinct()
    latest = latest_per_series(feature_rows(spark, root, encode=False)).select(
        *KEY, F.col("inventory_level").alias("current_inventory"),
        F.col("rolling_7_day_avg_sales").alias("mean_sales"))
    fc = latest_supplied_forecast(runs).select(
        *KEY, F.col("forecast_7_day_demand").alias("forecast"), "model_used")
    pairs = keys.join(latest, KEY, "left").join(fc, KEY, "left").withColumns({
        "has_history": F.col("current_inventory").isNotNull(),
        "current_inventory": F.coalesce(F.col("current_inventory"), F.lit(0).cast("long")),
        "mean_sales": F.coalesce(F.col("mean_sales"), F.lit(0.0)),
    })
    cols = INVESTIGATION_COLUMNS[:2] + ["has_history"] + INVESTIGATION_COLUMNS[2:]
    return investigate(pairs, as_of).select(cols)


def investigate_keys_in_context(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Investigate every pair named by the forecast runs as the risk table rates it.

    Category thresholds and promotions count, so bucket and action agree with
    the daily run. Pairs without feed rows have no stock, hence endless cover.
    """
    runs = read_input(spark, root, "forecast_runs")
    keys = runs.select(strip_ws("store_id").alias("store_id"),
                       strip_ws("product_id").alias("product_id")).distinct()
    risk = latest_risk_rows(spark, root).select(
        *KEY, F.lit(True).alias("has_history"), "category", "holiday_or_promo_flag", "inventory_level",
        "rolling_7_day_avg_sales", "inventory_cover_days", "risk_bucket", "stock_out_risk")
    forecast = latest_supplied_forecast(runs).select(*KEY, "forecast_7_day_demand", "model_used")
    demand = F.coalesce(F.col("forecast_7_day_demand"), F.lit(0.0))
    pairs = keys.join(risk, KEY, "left").join(forecast, KEY, "left").withColumns({
        "has_history": F.coalesce("has_history", F.lit(False)),
        "current_inventory": F.coalesce(F.col("inventory_level"), F.lit(0).cast("long")),
        "avg_daily_sales": half_even(F.coalesce(F.col("rolling_7_day_avg_sales"), F.lit(0.0)), 2),
        "model_used": F.when(F.col("forecast_7_day_demand").isNull(), F.lit(NOT_AVAILABLE))
        .otherwise(F.col("model_used")),
        "forecast_7_day_demand": demand,
        "inventory_cover_days": F.coalesce(F.col("inventory_cover_days"), F.lit(INF)),
        "risk_bucket": F.coalesce(F.col("risk_bucket"), F.lit("Overstock")),
        "stock_out_risk": F.coalesce(F.col("stock_out_risk"), demand > 0),
    }).withColumn("recommended_action", recommended_action(F.col("risk_bucket"), F.col("holiday_or_promo_flag")))
    return pairs.select(
        *KEY, "has_history", "category", "holiday_or_promo_flag", *INVESTIGATION_COLUMNS[2:-2],
        explanation(*[F.col(c) for c in ("product_id", "store_id", "forecast_7_day_demand", "inventory_cover_days",
                                         "risk_bucket", "recommended_action")]).alias("summary"),
        F.lit("pending").alias("approval_status"))


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Latest stock and 7-row mean sales (half-even, 2 dp) per series."""
    latest = latest_per_series(feature_rows(spark, root, encode=False))
    return latest.select(*KEY, F.col("date").alias("latest_date"),
                         F.col("inventory_level").alias("current_inventory"),
                         half_even("rolling_7_day_avg_sales", 2).alias("avg_daily_sales"))


def forecast_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecast and model per series seen in the feed; 0 and 'not_available' if none."""
    keys = cleaned_daily(spark, root).select(*KEY).distinct()
    fc = supplied_forecast(spark, root).select(*KEY, F.col("forecast_7_day_demand").alias("_f"),
                                               F.col("model_used").alias("_m"), F.lit(True).alias("_hit"))
    joined = keys.join(fc, KEY, "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(*KEY, F.when(hit, F.col("_f")).otherwise(F.lit(0.0)).alias("forecast_7_day_demand"),
                         F.when(hit, F.col("_m")).otherwise(F.lit("not_available")).alias("model_used"),
                         hit.alias("has_forecast"))


def explanations(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One readable sentence per series explaining today's recommendation."""
    daily = daily_replenishment(spark, root, as_of)
    return daily.select(*KEY, explanation(
        F.col("product_id"), F.col("store_id"), F.col("forecast_7_day_demand"),
        F.col("inventory_cover_days"), F.col("risk_bucket"),
        F.col("recommended_action")).alias("summary"))


def buffered_plan(spark: SparkSession, root: str) -> DataFrame:
    return buffered_action_plan(risk_rows(spark, root))


def unmatched_forecast_count(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_forecast_counts(feature_rows(spark, root, encode=False),
                                     supplied_forecast(spark, root))


# ---------------------------------------------------------------- DuckDB SQL

LATEST_SUPPLIED_FORECAST_SQL = "WITH " + LATEST_FORECAST_CTE + " SELECT * FROM latest_fc"

SCORE_RISK_SQL = "WITH " + RISK_CTE + (
    " SELECT ingest_seq, store_id, product_id, date, category, inventory_level, "
    "rolling_7_day_avg_sales, forecast_7_day_demand, has_forecast, inventory_cover_days, "
    "critical_below, warning_below, normal_up_to, risk_bucket, stock_out_risk, "
    "holiday_or_promo_flag FROM risk")


def _action_sql(as_of: datetime) -> str:
    stamp = as_of.strftime("%Y%m%d%H%M%S")
    return (
        f"store_id || '_' || product_id || '_{stamp}' AS action_id, "
        "CASE WHEN risk_bucket IN ('Critical', 'Warning') AND coalesce(holiday_or_promo_flag, 0) = 1 "
        "THEN 'Pre-stock before promotion/holiday' WHEN risk_bucket = 'Critical' THEN 'Reorder urgently' "
        "WHEN risk_bucket = 'Warning' THEN 'Replenish / monitor' "
        "WHEN risk_bucket = 'Overstock' THEN 'Review stock / consider markdown' "
        "ELSE 'No action' END AS recommended_action, "
        "CAST(greatest(0, " + rnd("forecast_7_day_demand - inventory_level", 0)
        + ") AS BIGINT) AS recommended_quantity, "
        "risk_bucket IN ('Critical', 'Warning') AS approval_required, "
        "'pending' AS approval_status, inventory_level AS current_inventory")


RECOMMEND_ACTIONS_SQL = "WITH " + RISK_CTE + (
    " SELECT ingest_seq, date, action_id, store_id, product_id, forecast_7_day_demand, "
    "current_inventory, inventory_cover_days, risk_bucket, recommended_action, "
    "recommended_quantity, approval_required, approval_status FROM (SELECT *, "
    + _action_sql(DEFAULT_AS_OF) + " FROM risk)")

DAILY_REPLENISHMENT_SQL = "WITH " + LATEST_RISK_CTE + (
    " SELECT action_id, store_id, product_id, date, forecast_7_day_demand, current_inventory, "
    "inventory_cover_days, risk_bucket, recommended_action, recommended_quantity, "
    "approval_required, approval_status FROM (SELECT *, " + _action_sql(DEFAULT_AS_OF)
    + " FROM latest_risk)")

BUFFERED_ACTION_PLAN_SQL = "WITH " + RISK_CTE + (
    " SELECT ingest_seq, store_id || '_' || product_id AS action_id, store_id, product_id, "
    "risk_bucket, CASE risk_bucket WHEN 'Critical' THEN 'Reorder urgently' "
    "WHEN 'Warning' THEN 'Replenish / monitor' ELSE 'Review markdown' END AS recommended_action, "
    "CASE WHEN risk_bucket = 'Overstock' THEN CAST(0 AS BIGINT) ELSE "
    "CAST(floor(greatest(1.5 * forecast_7_day_demand - inventory_level, 0)) AS BIGINT) END "
    "AS recommended_quantity, 'Pending' AS approval_status FROM risk "
    "WHERE risk_bucket IN ('Critical', 'Warning', 'Overstock')")

_INVESTIGATE_TAIL = (
    ", inv1 AS (SELECT *, " + rnd("coalesce(mean_sales, 0)", 2) + " AS avg_daily_sales, "
    "CASE WHEN forecast IS NULL THEN 'not_available' ELSE model_used END AS model_used2, "
    "coalesce(forecast, 0) AS forecast_7_day_demand FROM pairs), "
    "inv2 AS (SELECT *, CASE WHEN avg_daily_sales <= 0 THEN CAST('Infinity' AS DOUBLE) ELSE "
    + rnd("current_inventory / avg_daily_sales", 2) + " END AS inventory_cover_days FROM inv1), "
    "inv3 AS (SELECT *, CASE WHEN inventory_cover_days < 2 THEN 'Critical' "
    "WHEN inventory_cover_days < 5 THEN 'Warning' WHEN inventory_cover_days <= 21 THEN 'Normal' "
    "ELSE 'Overstock' END AS risk_bucket FROM inv2), "
    "inv AS (SELECT *, forecast_7_day_demand > current_inventory AS stock_out_risk, "
    "CASE risk_bucket WHEN 'Critical' THEN 'Reorder urgently' WHEN 'Warning' THEN "
    "'Replenish / monitor' WHEN 'Overstock' THEN 'Review stock / consider markdown' "
    "ELSE 'No action' END AS recommended_action, 'pending' AS approval_status FROM inv3)")

INVESTIGATE_TOP_RISKS_SQL = "WITH " + LATEST_RISK_CTE + (
    ", top AS (SELECT CAST(row_number() OVER (ORDER BY inventory_cover_days, store_id, "
    "product_id) AS INTEGER) AS rank, store_id, product_id, inventory_level AS current_inventory, "
    "rolling_7_day_avg_sales AS mean_sales FROM latest_risk WHERE risk_bucket IN "
    "('Critical', 'Warning') ORDER BY inventory_cover_days, store_id, product_id LIMIT 5), "
    "pairs AS (SELECT t.*, l.forecast_7_day_demand AS forecast, l.model_used FROM top t "
    "LEFT JOIN latest_fc l USING (store_id, product_id))" + _INVESTIGATE_TAIL
    + " SELECT rank, store_id, product_id, current_inventory, avg_daily_sales, "
    "forecast_7_day_demand, model_used2 AS model_used, inventory_cover_days, risk_bucket, "
    "stock_out_risk, recommended_action, approval_status, "
    f"TIMESTAMP '{DEFAULT_AS_OF:%Y-%m-%d %H:%M:%S}' AS requested_at FROM inv")

UNMATCHED_FORECAST_COUNT_SQL = "WITH " + RISK_CTE + (
    ", fk AS (SELECT DISTINCT store_id, product_id FROM latest_fc), "
    "fs AS (SELECT store_id, product_id, count(*) AS n FROM features GROUP BY ALL) "
    "SELECT CAST(coalesce(sum(fs.n), 0) AS BIGINT) AS feature_rows, "
    "CAST(coalesce(sum(CASE WHEN fk.store_id IS NULL THEN fs.n END), 0) AS BIGINT) AS rows_without_forecast, "
    "count(fs.store_id) AS series, count(CASE WHEN fs.store_id IS NOT NULL AND fk.store_id IS NULL "
    "THEN 1 END) AS series_without_forecast, count(CASE WHEN fk.store_id IS NOT NULL AND "
    "fs.store_id IS NULL THEN 1 END) AS forecasts_without_series "
    "FROM fs FULL OUTER JOIN fk ON fs.store_id = fk.store_id AND fs.product_id = fk.product_id")

INVENTORY_SUMMARY_SQL = "WITH " + FEATURES_CTE + (
    " SELECT store_id, product_id, date AS latest_date, inventory_level AS current_inventory, "
    + rnd("rolling_7_day_avg_sales", 2) + " AS avg_daily_sales FROM features QUALIFY row_number() OVER "
    "(PARTITION BY store_id, product_id ORDER BY date DESC, ingest_seq DESC) = 1")

FORECAST_LOOKUP_SQL = "WITH " + CLEANED_CTE + ", " + LATEST_FORECAST_CTE + (
    ", k AS (SELECT DISTINCT store_id, product_id FROM cleaned) SELECT k.store_id, k.product_id, "
    "CASE WHEN l.store_id IS NULL THEN 0.0 ELSE l.forecast_7_day_demand END AS forecast_7_day_demand, "
    "CASE WHEN l.store_id IS NULL THEN 'not_available' ELSE l.model_used END AS model_used, "
    "l.store_id IS NOT NULL AS has_forecast FROM k LEFT JOIN latest_fc l ON k.store_id = l.store_id "
    "AND k.product_id = l.product_id")


def _code_dictionary_sql(col: str) -> str:
    return (f"d_{col} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM "
            f"(SELECT DISTINCT {col} AS v FROM fbase WHERE {col} IS NOT NULL))")


_CODED = ["category", "region", "weather_condition", "seasonality"]

FEATURE_ROWS_CTE = CLEANED_CTE + (
    ", fbase AS (SELECT * FROM cleaned WHERE date IS NOT NULL), "
    + ", ".join(_code_dictionary_sql(c) for c in _CODED) + ", "
    "fwin AS (SELECT *, lag(units_sold, 1) OVER w AS lag_1_day_sales, lag(units_sold, 7) OVER w AS "
    "lag_7_day_sales, avg(units_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS "
    "rolling_7_day_avg_sales, avg(units_sold) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS "
    "rolling_14_day_avg_sales, avg(units_sold) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS "
    "rolling_28_day_avg_sales, avg(inventory_level) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS "
    "rolling_7_day_inventory, lag(price) OVER w AS prev_price FROM fbase "
    "WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date, ingest_seq)), "
    "frows AS (SELECT f.*, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, "
    "CAST(weekofyear(date) AS INTEGER) AS week_of_year, CAST(month(date) AS INTEGER) AS month, "
    "CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend, "
    "CASE WHEN prev_price IS NULL OR price IS NULL THEN 0.0 WHEN prev_price = 0 AND price = 0 THEN 0.0 "
    "WHEN prev_price = 0 THEN CASE WHEN price > 0 THEN CAST('Infinity' AS DOUBLE) ELSE "
    "CAST('-Infinity' AS DOUBLE) END ELSE 100.0 * (price - prev_price) / prev_price END AS price_change_pct, "
    "CASE WHEN rolling_7_day_avg_sales = 0 THEN 0.0 ELSE "
    + rnd("inventory_level / rolling_7_day_avg_sales", 2) + " END AS inventory_cover_days, "
    + ", ".join(f"coalesce(d_{c}.code, -1) AS {c}_encoded" for c in _CODED)
    + " FROM fwin f " + " ".join(f"LEFT JOIN d_{c} ON f.{c} = d_{c}.v" for c in _CODED) + ")")

BUILD_FEATURES_SQL = "WITH " + FEATURE_ROWS_CTE + " SELECT " + ", ".join(FEATURE_COLUMNS) + " FROM frows"
BUILD_RESENT_FEATURES_SQL = BUILD_FEATURES_SQL.replace("store_daily", "resent_daily")


def _summary_sql(product: str, store: str, forecast: str, cover: str, bucket: str, action: str) -> str:
    cover_text = (f"CASE WHEN {cover} = CAST('Infinity' AS DOUBLE) THEN 'unlimited' "
                  f"ELSE printf('%.2f', {cover}) END")
    return (f"printf('{EXPLANATION_TEMPLATE}', {product}, {store}, printf('%.1f', "
            + rnd(forecast, 1) + f"), {cover_text}, {bucket}, {action})")


EXPLANATIONS_SQL = "WITH " + LATEST_RISK_CTE + (
    ", acts AS (SELECT *, " + _action_sql(DEFAULT_AS_OF) + " FROM latest_risk) SELECT store_id, product_id, "
    + _summary_sql("product_id", "store_id", "forecast_7_day_demand", "inventory_cover_days", "risk_bucket",
                   "recommended_action") + " AS summary FROM acts")

_INVESTIGATE_SUMMARY = _summary_sql("product_id", "store_id", "forecast_7_day_demand", "inventory_cover_days",
                                    "risk_bucket", "recommended_action")

INVESTIGATE_TOP_RISKS_SQL = INVESTIGATE_TOP_RISKS_SQL.replace(
    "stock_out_risk, recommended_action, approval_status, ",
    "stock_out_risk, recommended_action, " + _INVESTIGATE_SUMMARY + " AS summary, approval_status, ")

INVESTIGATE_KEYS_SQL = "WITH " + FEATURES_CTE + ", " + LATEST_FORECAST_CTE + (
    ", keys AS (SELECT DISTINCT regexp_replace(store_id, '^\\s+|\\s+$', '', 'g') AS store_id, "
    "regexp_replace(product_id, '^\\s+|\\s+$', '', 'g') AS product_id FROM forecast_runs), "
    "latest AS (SELECT store_id, product_id, inventory_level, rolling_7_day_avg_sales FROM features QUALIFY "
    "row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC, ingest_seq DESC) = 1), "
    "pairs AS (SELECT k.store_id, k.product_id, l.store_id IS NOT NULL AS has_history, "
    "coalesce(l.inventory_level, 0) AS current_inventory, coalesce(l.rolling_7_day_avg_sales, 0.0) AS mean_sales, "
    "f.forecast_7_day_demand AS forecast, f.model_used FROM keys k LEFT JOIN latest l ON k.store_id = l.store_id "
    "AND k.product_id = l.product_id LEFT JOIN latest_fc f ON k.store_id = f.store_id AND "
    "k.product_id = f.product_id)" + _INVESTIGATE_TAIL
    + " SELECT store_id, product_id, has_history, current_inventory, avg_daily_sales, forecast_7_day_demand, "
    "model_used2 AS model_used, inventory_cover_days, risk_bucket, stock_out_risk, recommended_action, "
    + _INVESTIGATE_SUMMARY + " AS summary, approval_status FROM inv")

INVESTIGATE_KEYS_IN_CONTEXT_SQL = "WITH " + LATEST_RISK_CTE + (
    ", keys AS (SELECT DISTINCT regexp_replace(store_id, '^\\s+|\\s+$', '', 'g') AS store_id, "
    "regexp_replace(product_id, '^\\s+|\\s+$', '', 'g') AS product_id FROM forecast_runs), "
    "known AS (SELECT *, " + _action_sql(DEFAULT_AS_OF) + " FROM latest_risk), "
    "inv AS (SELECT k.store_id, k.product_id, r.store_id IS NOT NULL AS has_history, r.category, "
    "r.holiday_or_promo_flag, coalesce(r.inventory_level, 0) AS current_inventory, "
    + rnd("coalesce(r.rolling_7_day_avg_sales, 0)", 2) + " AS avg_daily_sales, "
    "coalesce(f.forecast_7_day_demand, 0) AS forecast_7_day_demand, "
    "CASE WHEN f.store_id IS NULL THEN 'not_available' ELSE f.model_used END AS model_used, "
    "coalesce(r.inventory_cover_days, CAST('Infinity' AS DOUBLE)) AS inventory_cover_days, "
    "coalesce(r.risk_bucket, 'Overstock') AS risk_bucket, "
    "coalesce(r.stock_out_risk, coalesce(f.forecast_7_day_demand, 0) > 0) AS stock_out_risk, "
    "coalesce(r.recommended_action, 'Review stock / consider markdown') AS recommended_action "
    "FROM keys k LEFT JOIN known r ON k.store_id = r.store_id AND k.product_id = r.product_id "
    "LEFT JOIN latest_fc f ON k.store_id = f.store_id AND k.product_id = f.product_id) "
    "SELECT *, " + _INVESTIGATE_SUMMARY + " AS summary, 'pending' AS approval_status FROM inv")
