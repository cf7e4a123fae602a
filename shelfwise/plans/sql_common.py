"""SQL fragments for DuckDB that state the shared inputs of many jobs.

``CLEANED_CTE`` is standard cleaning of ``store_daily``: ids stripped, dates
parsed strictly, repeated lines kept once, lines with missing or negative
sales or stock dropped, then a forward fill in feed order over the table.
"""

from shelfwise.operators.risk import CATEGORY_THRESHOLDS, DEFAULT_THRESHOLDS

_FILL = ["received_at", "date", "store_id", "product_id", "category", "region",
         "inventory_level", "units_sold", "units_ordered", "dataset_demand_forecast",
         "price", "discount", "weather_condition", "holiday_or_promo_flag",
         "competitor_price", "seasonality"]


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


PARSED_DAY_SQL = (
    "CASE WHEN regexp_full_match(" + _strip("date") + ", '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(" + _strip("date") + ", '%Y-%m-%d') AS DATE) END")

CLEANED_CTE = (
    "parsed AS (SELECT ingest_seq, received_at, " + PARSED_DAY_SQL + " AS date, "
    + _strip("store_id") + " AS store_id, " + _strip("product_id") + " AS product_id, "
    "category, region, inventory_level, units_sold, units_ordered, dataset_demand_forecast, "
    "price, discount, weather_condition, holiday_or_promo_flag, competitor_price, seasonality "
    "FROM store_daily WHERE units_sold >= 0 AND inventory_level >= 0), "
    "deduped AS (SELECT DISTINCT * FROM parsed), "
    "cleaned AS (SELECT ingest_seq, "
    + ", ".join(f"last_value({c} IGNORE NULLS) OVER fill AS {c}" for c in _FILL)
    + " FROM deduped WINDOW fill AS (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND CURRENT ROW))")

# Feature rows needed by risk: the 7-row mean per series row.
FEATURES_CTE = CLEANED_CTE + (
    ", features AS (SELECT *, avg(units_sold) OVER (PARTITION BY store_id, product_id "
    "ORDER BY date, ingest_seq ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) "
    "AS rolling_7_day_avg_sales FROM cleaned WHERE date IS NOT NULL)")

LATEST_FORECAST_CTE = (
    "latest_fc AS (SELECT store_id, product_id, forecast_7_day_demand, model_used, run_at "
    "FROM (SELECT " + _strip("store_id") + " AS store_id, " + _strip("product_id")
    + " AS product_id, forecast_7_day_demand, model_used, run_at, row_number() OVER "
    "(PARTITION BY " + _strip("store_id") + ", " + _strip("product_id")
    + " ORDER BY run_at DESC, forecast_id DESC) AS rn FROM forecast_runs "
    "WHERE forecast_7_day_demand IS NOT NULL) WHERE rn = 1)")


def rnd(expr: str, digits: int) -> str:
    """Half-even rounding as rint(x * 10^d) / 10^d."""
    if digits == 0:
        return f"round_even(CAST({expr} AS DOUBLE), 0)"
    scale = 10 ** digits
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale})"


def _thresholds_values() -> str:
    rows = ", ".join(f"('{c}', {a}, {b}, {n})" for c, (a, b, n) in CATEGORY_THRESHOLDS.items())
    return ("thresholds(category, critical_below, warning_below, normal_up_to) AS "
            f"(SELECT * FROM (VALUES {rows}))")


COVER_SQL = ("CASE WHEN rolling_7_day_avg_sales <= 0 THEN CAST('Infinity' AS DOUBLE) "
             "ELSE " + rnd("inventory_level / rolling_7_day_avg_sales", 2) + " END")

# Risk rows: features + latest forecast + cover, thresholds and bucket.
RISK_CTE = FEATURES_CTE + ", " + LATEST_FORECAST_CTE + ", " + _thresholds_values() + (
    ", risk_base AS (SELECT f.*, coalesce(l.forecast_7_day_demand, 0) AS forecast_7_day_demand, "
    "l.forecast_7_day_demand IS NOT NULL AS has_forecast, " + COVER_SQL + " AS cover, "
    f"CAST(coalesce(t.critical_below, {DEFAULT_THRESHOLDS[0]}) AS DOUBLE) AS critical_below, "
    f"CAST(coalesce(t.warning_below, {DEFAULT_THRESHOLDS[1]}) AS DOUBLE) AS warning_below, "
    f"CAST(coalesce(t.normal_up_to, {DEFAULT_THRESHOLDS[2]}) AS DOUBLE) AS normal_up_to "
    "FROM features f LEFT JOIN latest_fc l USING (store_id, product_id) "
    "LEFT JOIN thresholds t ON f.category = t.category), "
    "risk AS (SELECT *, cover AS inventory_cover_days, CASE WHEN cover < critical_below THEN 'Critical' "
    "WHEN cover < warning_below THEN 'Warning' WHEN cover <= normal_up_to THEN 'Normal' "
    "ELSE 'Overstock' END AS risk_bucket, "
    "coalesce(forecast_7_day_demand > inventory_level, false) AS stock_out_risk FROM risk_base)")

LATEST_RISK_CTE = RISK_CTE + (
    ", latest_risk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id, "
    "product_id ORDER BY date DESC, ingest_seq DESC) AS rn_latest FROM risk) "
    "WHERE rn_latest = 1)")
