"""Sales, promotion, inventory and risk reports over the cleaned feed and risk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import kpi
from shelfwise.operators.outcomes import forecast_run_accuracy as run_accuracy
from shelfwise.plans.replenishment import (DEFAULT_AS_OF, cleaned_daily, daily_replenishment,
                                           latest_risk_rows, risk_rows, stored_cleaned_daily,
                                           supplied_forecast)
from shelfwise.plans.sql_common import (CLEANED_CTE, LATEST_FORECAST_CTE, LATEST_RISK_CTE,
                                        RISK_CTE, rnd)
from shelfwise.sources.tables import read_input


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpi.sales_summary(cleaned_daily(spark, root))


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpi.sales_kpis(cleaned_daily(spark, root))


def daily_revenue(spark: SparkSession, root: str, by_store: bool = False) -> DataFrame:
    return kpi.daily_revenue(cleaned_daily(spark, root), by_store)


def promotion_revenue(spark: SparkSession, root: str) -> DataFrame:
    return kpi.promotion_revenue(cleaned_daily(spark, root))


def promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    return kpi.promotion_lift(cleaned_daily(spark, root)).select(
        "product_id", "promo_avg", "base_avg", "lift_pct")


def promotion_lift_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return kpi.promotion_lift(cleaned_daily(spark, root), ("category", "seasonality")).select(
        "category", "seasonality", "promo_rows", "base_rows", "promo_avg", "base_avg", "lift_pct")


def inventory_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpi.inventory_kpis(risk_rows(spark, root))


def risk_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return kpi.risk_breakdown(risk_rows(spark, root))


def forecast_by_product(spark: SparkSession, root: str) -> DataFrame:
    return kpi.forecast_by_product(supplied_forecast(spark, root))


def store_demand(spark: SparkSession, root: str) -> DataFrame:
    return kpi.store_demand(cleaned_daily(spark, root))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return kpi.monthly_sales(cleaned_daily(spark, root))


def weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    return kpi.weekly_sales(cleaned_daily(spark, root))


def promotion_demand(spark: SparkSession, root: str) -> DataFrame:
    return kpi.promotion_demand(cleaned_daily(spark, root))


def overstocked_products(spark: SparkSession, root: str, threshold: float = 21.0,
                         n: int = 5) -> DataFrame:
    return kpi.overstocked_products(cleaned_daily(spark, root), threshold, n)


def stockout_frequency(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return kpi.stockout_frequency(cleaned_daily(spark, root), n)


def top_products_revenue(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return kpi.top_products_revenue(cleaned_daily(spark, root), n)


def top_products_units(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return kpi.top_products_units(cleaned_daily(spark, root), n)


def lowest_inventory(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return kpi.lowest_inventory(cleaned_daily(spark, root), n)


def top_risks(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return kpi.top_risks(risk_rows(spark, root), n)


def risk_matrix(spark: SparkSession, root: str) -> DataFrame:
    return kpi.risk_matrix(risk_rows(spark, root))


def store_scorecard(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    cleaned = stored_cleaned_daily(spark, root)
    return kpi.store_scorecard(cleaned, daily_replenishment(spark, root, as_of, cleaned))


def category_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpi.category_risk_summary(latest_risk_rows(spark, root))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    return kpi.sales_cube(cleaned_daily(spark, root))


def price_position(spark: SparkSession, root: str) -> DataFrame:
    return kpi.price_position(cleaned_daily(spark, root))


def series_risk_history(spark: SparkSession, root: str) -> DataFrame:
    return kpi.series_risk_history(risk_rows(spark, root))


def supplied_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return kpi.supplied_forecast_accuracy(cleaned_daily(spark, root))


# ---------------------------------------------------------------- DuckDB SQL

_W = "WITH " + CLEANED_CTE
_REV = "units_sold * price"

SALES_SUMMARY_SQL = _W + (
    ", agg AS (SELECT store_id, product_id, grouping(store_id) AS gs, grouping(product_id) AS gp, "
    f"CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS u, CAST(coalesce(sum({_REV}), 0) AS DOUBLE) AS r "
    "FROM cleaned GROUP BY CUBE (store_id, product_id)) "
    "SELECT CASE WHEN gs = 1 THEN 'ALL' ELSE store_id END AS store_id, "
    "CASE WHEN gp = 1 THEN 'ALL' ELSE product_id END AS product_id, u AS total_units_sold, "
    "r AS total_revenue, CASE WHEN u = 0 THEN 0.0 ELSE " + rnd("r / u", 2)
    + " END AS avg_selling_price FROM agg")

SALES_KPIS_SQL = _W + (
    f" SELECT CAST(coalesce(sum({_REV}), 0) AS DOUBLE) AS total_revenue, "
    "CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_units, avg(price) AS mean_price FROM cleaned")

DAILY_REVENUE_SQL = _W + (
    f" SELECT date, CAST(NULL AS VARCHAR) AS store_id, CAST(coalesce(sum({_REV}), 0) AS DOUBLE) AS revenue, "
    "CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units FROM cleaned WHERE date IS NOT NULL GROUP BY date")

PROMOTION_REVENUE_SQL = _W + (
    ", g AS (SELECT CASE WHEN holiday_or_promo_flag = 1 THEN 'Promotion' ELSE 'Regular' END AS day_type, "
    f"CAST(coalesce(sum({_REV}), 0) AS DOUBLE) AS revenue FROM cleaned GROUP BY 1) "
    "SELECT day_type, revenue, CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END "
    "AS share FROM g")


def _lift_sql(keys: str, extra: bool) -> str:
    counts = ("count(*) FILTER (WHERE holiday_or_promo_flag = 1) AS promo_rows, "
              "count(*) FILTER (WHERE holiday_or_promo_flag IS DISTINCT FROM 1) AS base_rows, ")
    return _W + (
        f", g AS (SELECT {keys}, {counts}"
        "coalesce(" + rnd("avg(units_sold) FILTER (WHERE holiday_or_promo_flag = 1)", 2) + ", 0) AS promo_avg, "
        "coalesce(" + rnd("avg(units_sold) FILTER (WHERE holiday_or_promo_flag IS DISTINCT FROM 1)", 2)
        + f", 0) AS base_avg FROM cleaned GROUP BY {keys}) "
        f"SELECT {keys}, " + ("promo_rows, base_rows, " if extra else "")
        + "promo_avg, base_avg, CASE WHEN base_avg > 0 THEN "
        + rnd("(promo_avg - base_avg) / base_avg * 100", 1) + " ELSE 0.0 END AS lift_pct FROM g")


PROMOTION_LIFT_SQL = _lift_sql("product_id", False)
PROMOTION_LIFT_BY_SEGMENT_SQL = _lift_sql("category, seasonality", True)

INVENTORY_KPIS_SQL = "WITH " + RISK_CTE + (
    " SELECT CAST(coalesce(sum(inventory_level), 0) AS BIGINT) AS total_stock, "
    "avg(inventory_cover_days) FILTER (WHERE isfinite(inventory_cover_days)) AS mean_cover, "
    "count(*) FILTER (WHERE risk_bucket = 'Critical') AS critical_rows, "
    "count(*) FILTER (WHERE risk_bucket = 'Warning') AS warning_rows, "
    "count(*) FILTER (WHERE risk_bucket = 'Overstock') AS overstock_rows FROM risk")

RISK_BREAKDOWN_SQL = "WITH " + RISK_CTE + (
    " SELECT risk_bucket, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share "
    "FROM risk GROUP BY risk_bucket")

FORECAST_BY_PRODUCT_SQL = "WITH " + LATEST_FORECAST_CTE + (
    " SELECT product_id, sum(forecast_7_day_demand) AS total_forecast, count(*) AS forecasts "
    "FROM latest_fc GROUP BY product_id")

STORE_DEMAND_SQL = _W + (
    ", g AS (SELECT store_id, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units FROM cleaned "
    "GROUP BY store_id) SELECT CAST(row_number() OVER (ORDER BY units DESC, store_id) AS INTEGER) "
    "AS rank, store_id, units FROM g")

MONTHLY_SALES_SQL = _W + (
    " SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, "
    "CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units FROM cleaned WHERE date IS NOT NULL GROUP BY 1")

WEEKLY_SALES_SQL = _W + (
    " SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, "
    "CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units FROM cleaned WHERE date IS NOT NULL GROUP BY 1")

PROMOTION_DEMAND_SQL = _W + (
    " SELECT holiday_or_promo_flag, count(*) AS rows, avg(units_sold) AS mean_units FROM cleaned "
    "GROUP BY holiday_or_promo_flag")

OVERSTOCKED_PRODUCTS_SQL = _W + (
    ", g AS (SELECT product_id, avg(inventory_level) AS mean_stock, avg(units_sold) AS mean_sales "
    "FROM cleaned GROUP BY product_id), r AS (SELECT *, CASE WHEN mean_sales = 0 AND mean_stock > 0 "
    "THEN CAST('Infinity' AS DOUBLE) WHEN mean_sales = 0 THEN NULL ELSE mean_stock / mean_sales END "
    "AS ratio FROM g) SELECT CAST(row_number() OVER (ORDER BY ratio DESC, product_id) AS INTEGER) AS rank, "
    "product_id, mean_stock, mean_sales, ratio FROM r WHERE ratio > 21 "
    "ORDER BY ratio DESC, product_id LIMIT 5")

STOCKOUT_FREQUENCY_SQL = _W + (
    ", g AS (SELECT product_id, count(*) FILTER (WHERE units_sold > inventory_level) AS stockout_days, "
    "count(*) AS rows FROM cleaned GROUP BY product_id) SELECT CAST(row_number() OVER "
    "(ORDER BY stockout_days DESC, product_id) AS INTEGER) AS rank, product_id, stockout_days, rows "
    "FROM g ORDER BY stockout_days DESC, product_id LIMIT 10")

TOP_PRODUCTS_REVENUE_SQL = _W + (
    f", g AS (SELECT product_id, CAST(coalesce(sum({_REV}), 0) AS DOUBLE) AS revenue FROM cleaned "
    "GROUP BY product_id) SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) "
    "AS rank, product_id, revenue FROM g ORDER BY revenue DESC, product_id LIMIT 5")

TOP_PRODUCTS_UNITS_SQL = _W + (
    ", g AS (SELECT product_id, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units FROM cleaned "
    "GROUP BY product_id) SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) "
    "AS rank, product_id, units FROM g ORDER BY units DESC, product_id LIMIT 10")

LOWEST_INVENTORY_SQL = _W + (
    ", g AS (SELECT product_id, avg(inventory_level) AS mean_stock FROM cleaned GROUP BY product_id) "
    "SELECT CAST(row_number() OVER (ORDER BY mean_stock, product_id) AS INTEGER) AS rank, product_id, "
    "mean_stock FROM g ORDER BY mean_stock, product_id LIMIT 10")

TOP_RISKS_SQL = "WITH " + RISK_CTE + (
    " SELECT CAST(row_number() OVER (ORDER BY inventory_cover_days, store_id, product_id, date, "
    "ingest_seq) AS INTEGER) AS rank, ingest_seq, store_id, product_id, date, inventory_cover_days, "
    "risk_bucket, forecast_7_day_demand, inventory_level FROM risk WHERE risk_bucket IN "
    "('Critical', 'Warning') ORDER BY inventory_cover_days, store_id, product_id, date, ingest_seq LIMIT 5")

RISK_MATRIX_SQL = "WITH " + RISK_CTE + (
    " SELECT row_number() OVER (ORDER BY inventory_cover_days, store_id, product_id, date, ingest_seq) "
    "AS position, ingest_seq, store_id, product_id, date, inventory_cover_days, risk_bucket FROM risk")

_ACTION_QTY = ("CAST(greatest(0, " + rnd("forecast_7_day_demand - inventory_level", 0) + ") AS BIGINT)")

STORE_SCORECARD_SQL = "WITH " + LATEST_RISK_CTE + (
    f", s AS (SELECT store_id, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units, "
    f"CAST(coalesce(sum({_REV}), 0) AS DOUBLE) AS revenue, count(*) FILTER (WHERE units_sold > "
    "inventory_level) AS stockout_days, count(DISTINCT product_id) AS series FROM cleaned GROUP BY store_id), "
    "t AS (SELECT store_id, count(*) FILTER (WHERE risk_bucket = 'Critical') AS critical, "
    "count(*) FILTER (WHERE risk_bucket = 'Warning') AS warning, count(*) FILTER (WHERE risk_bucket = "
    "'Normal') AS normal, count(*) FILTER (WHERE risk_bucket = 'Overstock') AS overstock, "
    f"CAST(sum({_ACTION_QTY}) AS BIGINT) AS reorder_units, count(*) FILTER (WHERE risk_bucket IN "
    "('Critical', 'Warning')) AS approvals_needed FROM latest_risk GROUP BY store_id) "
    "SELECT s.store_id, units, revenue, stockout_days, series, "
    + ", ".join(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in
                ("critical", "warning", "normal", "overstock", "reorder_units", "approvals_needed"))
    + " FROM s LEFT JOIN t ON s.store_id IS NOT DISTINCT FROM t.store_id")

CATEGORY_RISK_SUMMARY_SQL = "WITH " + LATEST_RISK_CTE + (
    " SELECT region, category, count(*) AS series, count(*) FILTER (WHERE risk_bucket = 'Critical') "
    "AS critical, count(*) FILTER (WHERE risk_bucket = 'Warning') AS warning, count(*) FILTER "
    "(WHERE risk_bucket = 'Normal') AS normal, count(*) FILTER (WHERE risk_bucket = 'Overstock') "
    "AS overstock, count(*) FILTER (WHERE stock_out_risk) AS stock_out_flags, "
    f"CAST(coalesce(sum({_ACTION_QTY}), 0) AS BIGINT) AS reorder_units FROM latest_risk "
    "GROUP BY region, category")

SALES_CUBE_SQL = _W + (
    f", g AS (SELECT region, category, CAST(date_trunc('month', date) AS DATE) AS month_start, "
    f"units_sold, {_REV} AS revenue FROM cleaned WHERE date IS NOT NULL) "
    "SELECT CAST(grouping(region) AS VARCHAR) || CAST(grouping(category) AS VARCHAR) || "
    "CAST(grouping(month_start) AS VARCHAR) AS level, region, category, month_start, "
    "CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units, CAST(coalesce(sum(revenue), 0) AS DOUBLE) "
    "AS revenue FROM g GROUP BY CUBE (region, category, month_start)")

PRICE_POSITION_SQL = _W + (
    " SELECT product_id, count(*) AS rows, avg(price) AS mean_price, avg(competitor_price) AS "
    "mean_competitor_price, avg(100.0 * (price - competitor_price) / competitor_price) AS mean_gap_pct, "
    "count(*) FILTER (WHERE price > competitor_price) AS days_above FROM cleaned WHERE price IS NOT NULL "
    "AND competitor_price IS NOT NULL AND competitor_price > 0 GROUP BY product_id")

SERIES_RISK_HISTORY_SQL = "WITH " + RISK_CTE + (
    " SELECT store_id, product_id, count(*) AS rows, count(*) FILTER (WHERE risk_bucket = 'Critical') "
    "AS critical_days, count(*) FILTER (WHERE risk_bucket = 'Warning') AS warning_days, count(*) FILTER "
    "(WHERE risk_bucket = 'Normal') AS normal_days, count(*) FILTER (WHERE risk_bucket = 'Overstock') "
    "AS overstock_days, count(*) FILTER (WHERE stock_out_risk) AS stock_out_days, "
    "min(date) FILTER (WHERE risk_bucket = 'Critical') AS first_critical, "
    "max(date) FILTER (WHERE risk_bucket = 'Critical') AS last_critical FROM risk GROUP BY store_id, product_id")

SUPPLIED_FORECAST_ACCURACY_SQL = _W + (
    ", g AS (SELECT CASE WHEN grouping(category) = 1 THEN 'all' ELSE 'category' END AS level, category, "
    "count(*) AS rows, avg(abs(dataset_demand_forecast - units_sold)) AS mae, "
    "sqrt(avg((dataset_demand_forecast - units_sold) ^ 2)) AS rmse, "
    "sum(abs(dataset_demand_forecast - units_sold)) / greatest(sum(abs(units_sold)), 1e-8) AS wmape "
    "FROM cleaned WHERE dataset_demand_forecast IS NOT NULL GROUP BY ROLLUP (category)) "
    "SELECT level, category, rows, " + rnd("mae", 3) + " AS mae, " + rnd("rmse", 3) + " AS rmse, "
    + rnd("wmape", 4) + " AS wmape, 1 - " + rnd("wmape", 4) + " AS accuracy FROM g")


def forecast_run_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How well each run's delivered forecasts matched the seven days that followed."""
    return run_accuracy(read_input(spark, root, "forecast_runs"), cleaned_daily(spark, root))


FORECAST_RUN_ACCURACY_SQL = "WITH " + CLEANED_CTE + (
    ", days AS (SELECT store_id, product_id, date, units_sold FROM cleaned WHERE date IS NOT NULL QUALIFY "
    "row_number() OVER (PARTITION BY store_id, product_id, date ORDER BY ingest_seq DESC) = 1), "
    "named AS (SELECT * REPLACE (regexp_replace(store_id, '^\\s+|\\s+$', '', 'g') AS store_id, "
    "regexp_replace(product_id, '^\\s+|\\s+$', '', 'g') AS product_id), CAST(run_at AS DATE) AS run_date "
    "FROM forecast_runs WHERE forecast_7_day_demand IS NOT NULL), "
    "fc AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY store_id, product_id, run_date "
    "ORDER BY run_at DESC, forecast_id DESC) = 1), "
    "w AS (SELECT f.forecast_id, f.run_date, f.model_used, f.forecast_7_day_demand AS fc, "
    "CASE WHEN count(d.date) = 7 THEN sum(d.units_sold) END AS actual FROM fc f LEFT JOIN days d ON "
    "f.store_id = d.store_id AND f.product_id = d.product_id AND d.date BETWEEN f.run_date AND f.run_date + 6 "
    "GROUP BY ALL) SELECT run_date, model_used, count(*) AS forecasts, count(actual) AS scored, "
    "coalesce(sum(fc) FILTER (WHERE actual IS NOT NULL), 0) AS forecast_units, "
    "CAST(coalesce(sum(actual), 0) AS BIGINT) AS actual_units, "
    + rnd("avg(abs(fc - actual))", 3) + " AS mae, " + rnd("sqrt(avg((fc - actual) * (fc - actual)))", 3) + " AS rmse, "
    + rnd("sum(abs(fc - actual)) / greatest(sum(abs(actual)), 1e-8)", 4) + " AS wmape FROM w GROUP BY ALL")
