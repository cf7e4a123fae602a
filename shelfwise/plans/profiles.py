"""Profiling and data-quality jobs over the raw feed and the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import profiling as pf
from shelfwise.operators import quality as qa
from shelfwise.plans.replenishment import cleaned_daily
from shelfwise.plans.sql_common import CLEANED_CTE, PARSED_DAY_SQL, rnd
from shelfwise.session import new_run_dir
from shelfwise.sources.tables import read_input


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "store_daily")


def column_profile(spark, root):
    return pf.column_profile(_raw(spark, root))


def numeric_summary(spark, root):
    return pf.numeric_summary(_raw(spark, root))


def categorical_summary(spark, root):
    return pf.categorical_summary(_raw(spark, root))


def value_frequencies(spark, root):
    return pf.value_frequencies(_raw(spark, root))


def histogram(spark, root, bins: int = 30):
    return pf.histogram(_raw(spark, root), "units_sold", bins)


def box_statistics(spark, root):
    return pf.box_statistics(_raw(spark, root))


def correlation_matrix(spark, root):
    return pf.correlation_matrix(_raw(spark, root))


def sample_rows(spark, root, n: int = 5, seed: int = 42):
    return pf.sample_rows(_raw(spark, root), n, seed).select(
        "ingest_seq", "date", "store_id", "product_id", "units_sold")


def sales_by_driver(spark, root):
    return pf.sales_by_driver(_raw(spark, root))


def remove_outliers(spark, root):
    return pf.remove_outliers(cleaned_daily(spark, root)).select(
        "ingest_seq", "store_id", "product_id", "date", "units_sold")


def cap_outliers(spark, root):
    return pf.cap_outliers(cleaned_daily(spark, root)).select(
        "ingest_seq", "units_sold", "units_sold_capped")


def flag_outliers(spark, root):
    return pf.flag_outliers(cleaned_daily(spark, root)).select(
        "ingest_seq", "units_sold", "units_sold_outlier")


def approx_distinct_counts(spark, root):
    return pf.approx_distinct_counts(_raw(spark, root))


def approx_sales_quantiles(spark, root):
    return pf.approx_sales_quantiles(_raw(spark, root))


def data_quality_report(spark, root, json_path: str | None = None):
    """One-row quality report, also written as one JSON document."""
    out = json_path or f"{new_run_dir(spark, 'quality_report')}/report"
    return qa.quality_report(spark, cleaned_daily(spark, root), json_path=out)


def invalid_date_count(spark, root):
    return qa.invalid_date_count(_raw(spark, root))


def duplicate_counts(spark, root):
    return qa.duplicate_counts(_raw(spark, root))


def suspect_rows(spark, root):
    return qa.suspect_rows(_raw(spark, root))


def outlier_rows(spark, root):
    return qa.outlier_rows(_raw(spark, root))


def outlier_check(spark, root, columns=(*pf.NUMERIC_MEASURES, "profit_margin"), multiplier: float = 1.5):
    """Outliers of each column of the cleaned feed; asking for a column it lacks is no error."""
    return qa.outlier_check(cleaned_daily(spark, root), list(columns), multiplier)


def gap_rows(spark, root):
    return qa.gap_rows(cleaned_daily(spark, root))


def series_lengths(spark, root):
    return qa.series_lengths(cleaned_daily(spark, root))


def assortment_coverage(spark, root):
    return qa.assortment_coverage(cleaned_daily(spark, root))


# ---------------------------------------------------------------- DuckDB SQL

def _union(parts: list[str]) -> str:
    return " UNION ALL ".join(parts)


NUMERIC_SUMMARY_SQL = _union([
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM store_daily" for c in pf.NUMERIC_MEASURES])

CATEGORICAL_SUMMARY_SQL = "WITH vc AS (" + _union([
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM store_daily WHERE {c} IS NOT NULL "
    f"GROUP BY {c}" for c in pf.TEXT_COLUMNS]) + (
    "), ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS r "
    "FROM vc) SELECT column_name, CAST(sum(n) AS BIGINT) AS count, count(*) AS unique, "
    "max(CASE WHEN r = 1 THEN value END) AS top, max(CASE WHEN r = 1 THEN n END) AS freq "
    "FROM ranked GROUP BY column_name")

VALUE_FREQUENCIES_SQL = "WITH vc AS (" + _union([
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count FROM store_daily "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in pf.FREQUENCY_COLUMNS]) + (
    ") SELECT column_name, value, count, " + rnd("count / sum(count) OVER (PARTITION BY column_name)", 4)
    + " AS share FROM vc")

HISTOGRAM_SQL = (
    "WITH v AS (SELECT CAST(units_sold AS DOUBLE) AS x FROM store_daily WHERE units_sold IS NOT NULL), "
    "s AS (SELECT min(x) AS lo, max(x) AS hi, CASE WHEN min(x) = max(x) THEN 1 ELSE 30 END AS nb FROM v), "
    "b AS (SELECT CASE WHEN s.hi = s.lo THEN 0 ELSE CAST(least(floor((x - s.lo) / ((s.hi - s.lo) / s.nb)), "
    "s.nb - 1) AS INTEGER) END AS bin FROM v, s), c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin), "
    "axis AS (SELECT CAST(range AS INTEGER) AS bin FROM s, range(s.nb)) "
    "SELECT axis.bin, s.lo + axis.bin * ((s.hi - s.lo) / s.nb) AS lower, CASE WHEN axis.bin = s.nb - 1 "
    "THEN s.hi ELSE s.lo + (axis.bin + 1) * ((s.hi - s.lo) / s.nb) END AS upper, "
    "CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM axis CROSS JOIN s LEFT JOIN c ON axis.bin = c.bin")


def _box(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, q1, median, q3, "
            f"(SELECT CAST(min({c}) AS DOUBLE) FROM store_daily WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, "
            f"(SELECT CAST(max({c}) AS DOUBLE) FROM store_daily WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker, "
            f"(SELECT count(*) FROM store_daily WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) "
            f"AS outliers FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
            f"quantile_cont({c}, 0.75) AS q3 FROM store_daily)")


BOX_STATISTICS_SQL = _union([_box("units_sold"), _box("price")])


def _corr(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    value = "1.0" if x == y else f"corr({x}, {y})"
    return (f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {both}) AS pairs, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_samp({x}) FILTER (WHERE {both}) > 0 "
            f"AND var_samp({y}) FILTER (WHERE {both}) > 0 THEN {value} END AS corr FROM store_daily")


CORRELATION_MATRIX_SQL = _union([_corr(x, y) for x in pf.NUMERIC_MEASURES for y in pf.NUMERIC_MEASURES])


def _driver_bins(c: str) -> str:
    return (f"SELECT '{c}' AS driver, CAST(CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor(({c} - s.lo) / "
            f"((s.hi - s.lo) / 20)), 19) END AS BIGINT) AS g, units_sold FROM sold, "
            f"(SELECT min({c}) AS lo, max({c}) AS hi FROM sold) s WHERE {c} IS NOT NULL")


SALES_BY_DRIVER_SQL = (
    "WITH sold AS (SELECT * FROM store_daily WHERE units_sold IS NOT NULL), cells AS ("
    + _union([f"SELECT '{c}' AS driver, CAST({c} AS VARCHAR) AS g, units_sold FROM sold WHERE {c} IS NOT NULL"
              for c in pf.VALUE_DRIVERS] +
             [f"SELECT driver, CAST(g AS VARCHAR), units_sold FROM ({_driver_bins(c)})" for c in pf.BINNED_DRIVERS])
    + ") SELECT driver, g AS \"group\", count(*) AS lines, avg(units_sold) AS mean_units, "
    "min(units_sold) AS min_units, max(units_sold) AS max_units FROM cells GROUP BY driver, g")

_FENCES = ("f AS (SELECT quantile_cont(units_sold, 0.25) - 1.5 * (quantile_cont(units_sold, 0.75) - "
           "quantile_cont(units_sold, 0.25)) AS lo, quantile_cont(units_sold, 0.75) + 1.5 * "
           "(quantile_cont(units_sold, 0.75) - quantile_cont(units_sold, 0.25)) AS hi FROM cleaned)")

REMOVE_OUTLIERS_SQL = "WITH " + CLEANED_CTE + ", " + _FENCES + (
    " SELECT ingest_seq, store_id, product_id, date, units_sold FROM cleaned, f "
    "WHERE units_sold BETWEEN f.lo AND f.hi")

FLAG_OUTLIERS_SQL = "WITH " + CLEANED_CTE + ", " + _FENCES + (
    " SELECT ingest_seq, units_sold, CAST(CASE WHEN units_sold < f.lo OR units_sold > f.hi THEN 1 ELSE 0 END "
    "AS INTEGER) AS units_sold_outlier FROM cleaned, f")

CAP_OUTLIERS_SQL = "WITH " + CLEANED_CTE + (
    ", p AS (SELECT quantile_cont(units_sold, 0.01) AS lo, quantile_cont(units_sold, 0.99) AS hi FROM cleaned) "
    "SELECT ingest_seq, units_sold, least(greatest(CAST(units_sold AS DOUBLE), p.lo), p.hi) AS units_sold_capped "
    "FROM cleaned, p")

INVALID_DATE_COUNT_SQL = (
    "SELECT count(*) AS total_rows, count(*) FILTER (WHERE (" + PARSED_DAY_SQL + ") IS NULL) AS invalid_dates, "
    "count(*) FILTER (WHERE date IS NULL OR regexp_replace(date, '^\\s+|\\s+$', '', 'g') = '') AS empty_dates "
    "FROM store_daily")

DUPLICATE_COUNTS_SQL = (
    "WITH k AS (SELECT regexp_replace(store_id, '^\\s+|\\s+$', '', 'g') AS s, "
    "regexp_replace(product_id, '^\\s+|\\s+$', '', 'g') AS p, date AS d, count(*) AS n, "
    "count(DISTINCT ingest_seq) AS seqs FROM store_daily GROUP BY ALL) "
    "SELECT (SELECT count(*) FROM store_daily) AS rows, "
    "(SELECT count(*) FROM store_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_daily)) "
    "AS exact_duplicate_rows, (SELECT count(*) FROM store_daily) - (SELECT count(*) FROM k) "
    "AS key_duplicate_rows, (SELECT count(*) FROM k WHERE seqs > 1) AS corrected_keys")

SUSPECT_ROWS_SQL = (
    "WITH lines AS (SELECT DISTINCT * FROM store_daily) "
    "SELECT ingest_seq, 'non_positive_sales' AS rule, CAST(units_sold AS DOUBLE) AS value FROM lines WHERE units_sold <= 0 "
    "UNION ALL SELECT ingest_seq, 'negative_stock', CAST(inventory_level AS DOUBLE) FROM lines WHERE inventory_level < 0 "
    "UNION ALL SELECT ingest_seq, 'negative_forecast', dataset_demand_forecast FROM lines WHERE dataset_demand_forecast < 0 "
    "UNION ALL SELECT ingest_seq, 'negative_price', price FROM lines WHERE price < 0")


def _outlier_part(c: str) -> str:
    return (f"SELECT ingest_seq, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value, lo AS lower, hi AS upper "
            f"FROM lines, (SELECT quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) "
            f"AS lo, quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS hi "
            f"FROM lines) WHERE {c} < lo OR {c} > hi")


OUTLIER_ROWS_SQL = "WITH lines AS (SELECT DISTINCT * FROM store_daily) " + _union(
    [_outlier_part(c) for c in ("price", "units_sold", "dataset_demand_forecast")])

OUTLIER_CHECK_SQL = "WITH " + CLEANED_CTE + ", " + ", ".join(
    f"q_{c} AS (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.25) AS a, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS b FROM cleaned)"
    for c in pf.NUMERIC_MEASURES) + " " + _union(
    [f"SELECT '{c}' AS column_name, min(a - 1.5 * (b - a)) AS lower, min(b + 1.5 * (b - a)) AS upper, "
     f"count(*) FILTER ({c} < a - 1.5 * (b - a) OR {c} > b + 1.5 * (b - a)) AS outlier_count, CAST(NULL AS VARCHAR) AS note "
     f"FROM cleaned, q_{c}" for c in pf.NUMERIC_MEASURES]
    + ["SELECT 'profit_margin', NULL, NULL, 0, 'column not found'"])

GAP_ROWS_SQL = "WITH " + CLEANED_CTE + (
    ", g AS (SELECT ingest_seq, store_id, product_id, date, lag(date) OVER (PARTITION BY store_id, product_id "
    "ORDER BY date, ingest_seq) AS prev_date FROM cleaned WHERE date IS NOT NULL) "
    "SELECT *, CAST(date - prev_date AS INTEGER) AS gap_days FROM g WHERE date - prev_date > 1")

SERIES_LENGTHS_SQL = "WITH " + CLEANED_CTE + (
    " SELECT store_id, product_id, count(*) AS rows, count(DISTINCT date) AS distinct_days, "
    "min(date) AS first_date, max(date) AS last_date FROM cleaned GROUP BY store_id, product_id")

ASSORTMENT_COVERAGE_SQL = "WITH " + CLEANED_CTE + (
    ", s AS (SELECT count(DISTINCT store_id) AS stores, count(DISTINCT product_id) AS products, "
    "(SELECT count(*) FROM (SELECT DISTINCT store_id, product_id FROM cleaned)) AS seen_pairs FROM cleaned) "
    "SELECT stores, products, stores * products AS expected_pairs, seen_pairs, "
    "stores * products - seen_pairs AS missing_pairs, CASE WHEN stores * products > 0 THEN "
    + rnd("seen_pairs / (stores * products)", 4) + " END AS coverage FROM s")


_CLEANED_COLUMNS = ["ingest_seq", "received_at", "date", "store_id", "product_id", "category", "region",
                    "inventory_level", "units_sold", "units_ordered", "dataset_demand_forecast", "price",
                    "discount", "weather_condition", "holiday_or_promo_flag", "competitor_price", "seasonality"]


def _map_sql(pairs: list[tuple[str, str]]) -> str:
    """A MAP of the non-zero counts among (name, count expression) pairs."""
    entries = ", ".join(f"{{'k': '{k}', 'v': {v}}}" for k, v in pairs)
    return f"map_from_entries(list_filter([{entries}], lambda e: e.v > 0))"


def _fences(c: str) -> str:
    q1 = f"quantile_cont({c}, 0.25)"
    q3 = f"quantile_cont({c}, 0.75)"
    return f"{q1} - 1.5 * ({q3} - {q1}) AS {c}_lower, {q3} + 1.5 * ({q3} - {q1}) AS {c}_upper"


DATA_QUALITY_REPORT_SQL = "WITH " + CLEANED_CTE + (
    ", base AS (SELECT count(*) AS total_rows, min(date) AS min_date, max(date) AS max_date, "
    "count(DISTINCT store_id) AS unique_stores, count(DISTINCT product_id) AS unique_products, "
    + _map_sql([(c, f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT)") for c in _CLEANED_COLUMNS])
    + " AS missing_values, "
    + _map_sql([(c, f"CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT)") for c in qa.NEGATIVE_CHECK_COLUMNS])
    + " AS negative_values, " + _fences("units_sold") + ", " + _fences("price") + " FROM cleaned), "
    "keys AS (SELECT count(*) AS n FROM (SELECT DISTINCT store_id, product_id, date FROM cleaned)), "
    "whole AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM cleaned)), "
    "series AS (SELECT store_id, product_id, date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) "
    "AS missing FROM cleaned WHERE date IS NOT NULL GROUP BY store_id, product_id), "
    "gaps AS (SELECT count(*) AS checked, count(*) FILTER (WHERE missing > 0) AS with_gaps, "
    "coalesce(list_sort(list(store_id || '|' || product_id) FILTER (WHERE missing > 0))[1:5], []) AS sample "
    "FROM series) "
    "SELECT b.total_rows, 17 AS total_columns, b.min_date, b.max_date, b.unique_stores, b.unique_products, "
    "b.missing_values, b.total_rows - w.n AS exact_duplicate_rows, b.total_rows - k.n AS key_duplicate_rows, "
    "b.negative_values, b.units_sold_lower, b.units_sold_upper, "
    "(SELECT count(*) FROM cleaned WHERE units_sold < b.units_sold_lower OR units_sold > b.units_sold_upper) "
    "AS units_sold_outliers, b.price_lower, b.price_upper, "
    "(SELECT count(*) FROM cleaned WHERE price < b.price_lower OR price > b.price_upper) AS price_outliers, "
    "g.checked AS series_checked, g.with_gaps AS series_with_gaps, g.sample AS gap_sample "
    "FROM base b, keys k, whole w, gaps g")
