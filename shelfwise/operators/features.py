"""Time-series features per store/product series.

All window columns share one window specification -- series partitioned,
ordered by date then feed line -- so Spark plans a single shuffle and a single
sort for all of them. "n rows back" counts rows, not calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import INF, NEG_INF, half_even
from shelfwise.operators.cleaning import label_encode
from shelfwise.operators.ordering import global_position
from shelfwise.sources.schema import require_columns

KEY = ["store_id", "product_id"]
FEATURE_CODE_COLUMNS = ["category", "region", "weather_condition", "seasonality"]
REQUIRED = ["date", "store_id", "product_id", "units_sold", "inventory_level", "price"]


#: Rows before its own that the features of a row can look back on.
LOOK_BACK = 28


def series_window(order=("date", "ingest_seq"), within=()) -> Window:
    return Window.partitionBy(*KEY, *within).orderBy(*order)


def series_blocks(df: DataFrame, rows: int) -> DataFrame:
    """Cut the table, in order of series and time, into blocks of ``rows`` rows.

    Adds ``_block``. The rows before a block that its features look back on are
    copied into it and marked by ``_copied``. A window within series and block
    then gives the values of one over the whole series, and a series of any
    length is spread over many tasks.
    """
    if rows < LOOK_BACK:
        raise ValueError(f"a block needs at least {LOOK_BACK} rows")
    df = global_position(df, [*KEY, "date", "ingest_seq"], "_position")
    block = F.floor(F.col("_position") / rows)
    own = F.struct(block.alias("_block"), F.lit(False).alias("_copied"))
    ahead = F.struct((block + 1).alias("_block"), F.lit(True).alias("_copied"))
    places = F.when(F.col("_position") % rows >= rows - LOOK_BACK, F.array(own, ahead)).otherwise(F.array(own))
    return df.select("*", F.inline(places)).drop("_position")


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    d = F.col(date_col)
    return {
        "day_of_week": F.weekday(d).cast("int"),          # Monday = 0
        "week_of_year": F.weekofyear(d).cast("int"),      # ISO week
        "month": F.month(d).cast("int"),
        "is_weekend": (F.weekday(d) >= 5).cast("int"),
    }


def _rolling_mean(col: str, rows: int, w: Window, include_current: bool = True) -> Column:
    end = 0 if include_current else -1
    return F.avg(F.col(col)).over(w.rowsBetween(-(rows - 1) + end, end))


def price_change_percent(price: Column, prev: Column) -> Column:
    """100 (price - prev) / prev; 0 on a first row, a NULL side or 0 -> 0; +/-inf after 0."""
    return (F.when(prev.isNull() | price.isNull(), F.lit(0.0))
            .when((prev == 0) & (price == 0), F.lit(0.0))
            .when(prev == 0, F.when(price > 0, F.lit(INF)).otherwise(F.lit(NEG_INF)))
            .otherwise(F.lit(100.0) * (price - prev) / prev))


def price_change_fraction(price: Column, prev: Column) -> Column:
    """(price - prev) / prev; 0 on a first row, a NULL side or a non-positive prev."""
    return (F.when(prev.isNull() | price.isNull() | (prev <= 0), F.lit(0.0))
            .otherwise((price - prev) / prev))


def window_columns(include_current: bool = True, within=()) -> dict[str, Column]:
    w = series_window(within=within)
    return {
        "lag_1_day_sales": F.lag("units_sold", 1).over(w),
        "lag_7_day_sales": F.lag("units_sold", 7).over(w),
        "rolling_7_day_avg_sales": _rolling_mean("units_sold", 7, w, include_current),
        "rolling_14_day_avg_sales": _rolling_mean("units_sold", 14, w, include_current),
        "rolling_28_day_avg_sales": _rolling_mean("units_sold", 28, w, include_current),
        "rolling_7_day_inventory": _rolling_mean("inventory_level", 7, w, include_current),
        "_prev_price": F.lag("price", 1).over(w),
    }


def add_features(cleaned: DataFrame, encode: bool = True,
                 include_current: bool = True, block_rows: int | None = None) -> DataFrame:
    """Main feature table over cleaned daily rows (rows with a NULL date dropped).

    Adds calendar columns, sales lags, rolling means of sales and stock,
    ``price_change_pct`` and ``inventory_cover_days`` (stock over the 7-row
    mean, half-even to 2 dp, 0 when the mean is 0), plus category, region,
    weather and season codes when ``encode`` is set. With ``block_rows``, long
    series are cut (see ``series_blocks``); the values stay the same.
    """
    require_columns(cleaned, REQUIRED, "feature input")
    df = cleaned.filter(F.col("date").isNotNull())
    if block_rows:
        df = series_blocks(df, block_rows).withColumns(window_columns(include_current, ["_block"]))
        df = df.filter(~F.col("_copied")).drop("_block", "_copied")
    else:
        df = df.withColumns(window_columns(include_current))
    df = df.withColumns(calendar_columns())
    mean7 = F.col("rolling_7_day_avg_sales")
    df = df.withColumns({
        "price_change_pct": price_change_percent(F.col("price"), F.col("_prev_price")),
        "inventory_cover_days": F.when(mean7 == 0, F.lit(0.0)).otherwise(
            half_even(F.col("inventory_level") / mean7, 2)),
    }).drop("_prev_price")
    if encode:
        df, _ = label_encode(df, FEATURE_CODE_COLUMNS)
    return df


FEATURE_COLUMNS = [
    "ingest_seq", "store_id", "product_id", "date", "day_of_week", "week_of_year",
    "month", "is_weekend", "lag_1_day_sales", "lag_7_day_sales",
    "rolling_7_day_avg_sales", "rolling_14_day_avg_sales", "rolling_28_day_avg_sales",
    "rolling_7_day_inventory", "price_change_pct", "inventory_cover_days",
    "category_encoded", "region_encoded", "weather_condition_encoded",
    "seasonality_encoded",
]


def add_features_complete(encoded: DataFrame) -> DataFrame:
    """Alternative feature table over the encoded feed.

    Fractional price change, unrounded cover (0 unless the mean is above 0).
    """
    df = encoded.filter(F.col("date").isNotNull())
    df = df.withColumns(calendar_columns()).withColumns(window_columns())
    mean7 = F.col("rolling_7_day_avg_sales")
    df = df.withColumns({
        "price_change": price_change_fraction(F.col("price"), F.col("_prev_price")),
        "inventory_cover_days": F.when(mean7 > 0, F.col("inventory_level") / mean7)
        .otherwise(F.lit(0.0)),
    }).drop("_prev_price")
    return df


COMPLETE_FEATURES = [
    "store_id_encoded", "product_id_encoded", "category_encoded", "region_encoded",
    "weather_condition_encoded", "seasonality_encoded", "inventory_level", "units_ordered", "price",
    "discount", "holiday_or_promo_flag", "competitor_price", "day_of_week", "week_of_year", "month",
    "is_weekend", "lag_1_day_sales", "lag_7_day_sales", "rolling_7_day_avg_sales",
    "rolling_14_day_avg_sales", "rolling_28_day_avg_sales", "rolling_7_day_inventory", "price_change",
    "inventory_cover_days",
]
COMPLETE_COLUMNS = ["ingest_seq", "store_id", "product_id", "date", *COMPLETE_FEATURES, "units_sold"]


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows without a NULL in any column, so each series loses at least its first seven."""
    return df.dropna()


def mark_latest(df: DataFrame, order=("date", "ingest_seq")) -> DataFrame:
    """Add ``is_latest``: whether a row is the most recent of its series (greatest date, then greatest line).

    The row with no successor in the series window is the latest. On a
    feature table that window's partitioning and order already exist, so
    this adds neither a shuffle nor a sort. A table that is stored with the
    mark gives its latest rows without being shuffled again.
    """
    return df.withColumn("is_latest", F.lead(F.lit(1), 1).over(series_window(order)).isNull())


def latest_per_series(df: DataFrame, order=("date", "ingest_seq")) -> DataFrame:
    """The most recent row of each series; uses the marks of ``mark_latest`` if ``df`` has them."""
    marked = df if "is_latest" in df.columns else mark_latest(df, order)
    return marked.filter("is_latest").drop("is_latest")
