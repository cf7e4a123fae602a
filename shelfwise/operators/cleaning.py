"""Cleaning of the raw daily feed.

Standard cleaning (``clean_standard``): strip ids, type dates, keep one copy
of repeated lines, drop lines with missing or negative sales or stock, and
forward-fill every remaining NULL from the nearest earlier line in feed order.

Encoded cleaning (``clean_encoded``): drops nothing, floors negative supplied
forecasts, label-encodes the text columns and adds log columns.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import parse_day, strip_ws
from shelfwise.session import new_run_dir, shuffle_partitions

KEY = ["store_id", "product_id"]


def strip_ids(df: DataFrame, columns=("store_id", "product_id")) -> DataFrame:
    return df.withColumns({c: strip_ws(c) for c in columns})


def parse_dates(df: DataFrame, column: str = "date") -> DataFrame:
    return df.withColumn(column, parse_day(column))


def drop_negative_rows(df: DataFrame) -> DataFrame:
    """Keep lines whose sales and stock are both present and not negative."""
    return df.filter((F.col("units_sold") >= 0) & (F.col("inventory_level") >= 0))


def drop_repeated_lines(df: DataFrame) -> DataFrame:
    """Keep one copy of each line that is identical in every column.

    A distinct over all columns is a hash aggregate with no buffer, which needs
    no sort. Each task holds the distinct rows of its partition (see ``deal_lines``).
    """
    return df.dropDuplicates()


#: Rows of the feed that one task holds; shorter feeds are cut further, but not below the second number.
ROWS_PER_RANGE = 500_000
FEWEST_ROWS = 10_000


def _tasks(df: DataFrame, rows_per_task: int) -> int:
    """Tasks for the rows of ``df``, which are counted."""
    rows = df.count()
    return max(min(shuffle_partitions(df.sparkSession), math.ceil(rows / FEWEST_ROWS)), math.ceil(rows / rows_per_task))


def deal_lines(df: DataFrame, rows_per_task: int = ROWS_PER_RANGE) -> DataFrame:
    """Deal lines to tasks by all their columns, so that copies meet and no task gets many more than ``rows_per_task``.

    Grouping by all columns then needs no other shuffle, and no task looks for
    copies in a whole input split. ``df`` is read once more, to count it.
    """
    return df.repartition(_tasks(df, rows_per_task) or 1, *df.columns)


def order_cuts(df: DataFrame, order_col: str = "ingest_seq", rows_per_range: int = ROWS_PER_RANGE) -> list[float]:
    """Ascending values of ``order_col`` that cut it into ranges of similar row counts.

    They are approximate quantiles, so a far-off value moves no cut. Two passes
    over a single column.
    """
    ranges = _tasks(df, rows_per_range)
    at = [k / ranges for k in range(1, ranges)]
    found = df.agg(F.percentile_approx(F.col(order_col).cast("double"), at, 20 * ranges)).first()[0] if at else None
    return sorted(set(found or []))


def forward_fill(df: DataFrame, order_col: str = "ingest_seq",
                 columns: list[str] | None = None,
                 rows_per_range: int = ROWS_PER_RANGE,
                 cuts: list[float] | None = None,
                 drop_repeated: bool = False,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Fill each NULL with the nearest earlier non-NULL value in ``order_col`` order.

    The order runs over the whole table, not per series. It is distributed by
    cutting ``order_col`` into contiguous ranges of similar row counts: each
    range is filled by a window of its own, and the last value of every earlier
    range reaches the next through a summary of one row per range, which is
    broadcast. Each range is a partition, so no task ever holds more than one.
    ``order_col`` must be unique in ``df`` but for copies of whole rows; NULLs
    before the first present value stay NULL.

    ``cuts`` (see ``order_cuts``) may come from a superset of ``df``. With
    ``drop_repeated`` one copy of each row is kept. Copies meet in their range,
    so they need no shuffle of their own and no task looks for them in more rows.

    With ``partition_by`` (e.g. store and product) values are carried only
    within each group -- one product never inherits another's price -- and
    the fill is a single window partitioned by that key.
    """
    if partition_by:
        columns = columns or [c for c in df.columns if c not in [order_col, *partition_by]]
        w = Window.partitionBy(*partition_by).orderBy(order_col) \
            .rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})
    columns = columns or [c for c in df.columns if c != order_col]
    cuts = order_cuts(df, order_col, rows_per_range) if cuts is None else cuts
    ranges = Bucketizer(splits=[-math.inf, *(cuts or [0.0]), math.inf], inputCol="_order", outputCol="_range")

    def with_range(frame: DataFrame) -> DataFrame:
        frame = ranges.transform(frame.withColumn("_order", F.col(order_col).cast("double"))).drop("_order")
        return frame.withColumn("_range", F.col("_range").cast("int"))

    # Last present value of each column in each range (partial aggregates).
    tail = with_range(df).groupBy("_range").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c)
        for c in columns])
    # Carry: last present value over all earlier ranges, one row for each.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = tail.select("_range", *[
        F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}")
        for c in columns])

    within = Window.partitionBy("_range").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, 0)
    dealt = with_range(df).repartitionById(max(len(cuts), 1) + 1, "_range")
    filled = (drop_repeated_lines(dealt) if drop_repeated else dealt).select(
        order_col, "_range",
        *[F.last(c, ignorenulls=True).over(within).alias(c) for c in columns])
    out = filled.join(F.broadcast(carry), "_range", "left")
    return out.select(*[
        F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) if c in columns
        else F.col(c)
        for c in df.columns])


def clean_standard(raw: DataFrame, fill_within: list[str] | None = None,
                   previous: DataFrame | None = None) -> DataFrame:
    """Standard cleaning of the raw feed; one row per surviving feed line.

    The forward fill runs in feed order over the whole table by default;
    ``fill_within=["store_id", "product_id"]`` confines it to each series.
    When ``raw`` continues a feed that was cleaned up to some line, ``previous``
    holds that cleaned line; its values fill NULLs too, and it isn't returned.
    """
    kept = drop_negative_rows(parse_dates(strip_ids(raw)))
    if fill_within:
        return forward_fill(drop_repeated_lines(kept), partition_by=fill_within)
    if previous is None:
        return forward_fill(kept, cuts=order_cuts(raw), drop_repeated=True)
    filled = forward_fill(kept.unionByName(previous), cuts=order_cuts(raw), drop_repeated=True)
    return filled.join(previous.select("ingest_seq"), "ingest_seq", "left_anti").select(raw.columns)


# ---------------------------------------------------------------- encoding

ENCODED_COLUMNS = ["store_id", "product_id", "category", "region",
                   "weather_condition", "seasonality"]


def code_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Dictionary (column_name, value, code) of 0-based codes in code-point order.

    Built from the distinct non-NULL values only, so its size follows the
    number of distinct values, not the number of rows.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    values = df.select(F.inline(cells))
    values = values.filter(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("column_name").orderBy("value")
    return values.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def apply_codes(df: DataFrame, dictionary: DataFrame, columns: list[str],
                suffix: str = "_encoded") -> DataFrame:
    """Add ``<col>_encoded`` from a code dictionary; NULL or unseen values get -1.

    A code column that ``df`` already has is kept. The dictionary is written
    with one folder per column, so Spark knows each column's size and
    broadcasts the short ones, however long another is.
    """
    columns = [c for c in columns if f"{c}{suffix}" not in df.columns]
    if not columns:
        return df
    spark = df.sparkSession
    folder = new_run_dir(spark, "codes")
    # A row that matches nothing gives every column a folder.
    marks = spark.createDataFrame([(c, None, -1) for c in columns], "column_name string, value string, code int")
    dictionary.select("column_name", "value", "code").unionAll(marks) \
        .write.partitionBy("column_name").parquet(f"{folder}/dictionary")
    out = df
    for c in columns:
        d = spark.read.schema("value string, code int").parquet(f"{folder}/dictionary/column_name={c}") \
            .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}{suffix}"))
        out = out.join(d, out[c].cast("string") == d[f"_v_{c}"], "left") \
            .drop(f"_v_{c}") \
            .withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(-1)))
    return out


def label_encode(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Label-encode ``columns``; returns the encoded table and its dictionary."""
    dictionary = code_dictionary(df, columns)
    return apply_codes(df, dictionary, columns), dictionary


def floor_supplied_forecast(df: DataFrame, column: str = "dataset_demand_forecast") -> DataFrame:
    """Negative supplied forecasts become 0; NULL stays NULL."""
    return df.withColumn(column, F.when(F.col(column) < 0, F.lit(0.0))
                         .otherwise(F.col(column)))


def _log1p_defined(col: str):
    """ln(1 + x), NULL when x is NULL or 1 + x is not positive."""
    x = F.col(col).cast("double")
    return F.when(x + F.lit(1.0) > 0, F.log1p(x))


def clean_encoded(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alternative cleaning; keeps every line (repeats too).

    Returns the encoded table and the code dictionary of its encoded columns.
    """
    df = parse_dates(raw)
    df = floor_supplied_forecast(df)
    df, dictionary = label_encode(df, ENCODED_COLUMNS)
    df = df.withColumns({
        "units_sold_log": _log1p_defined("units_sold"),
        "demand_forecast_log": _log1p_defined("dataset_demand_forecast"),
    })
    return df, dictionary
