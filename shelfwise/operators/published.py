"""The daily table in versions, and sales figures that follow its corrections.

Both tables are cut into months of the business day. A delivery rewrites only the
months it touches; their figures are then taken anew from the months' current
lines, so what a corrected line had added goes with it, and nothing is subtracted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.upsert import DAILY_KEY, latest_line_per_key
from shelfwise.sources.schema import schema_of
from shelfwise.sources.versions import describe, publish_version, read_version, versions

DAILY = schema_of("store_id string, product_id string, date date, ingest_seq bigint, received_at timestamp_ntz, "
                  "inventory_level bigint, units_sold bigint, units_ordered bigint, price double, holiday_or_promo_flag int")
FIGURES = schema_of("month string, level string, value string, lines bigint, units bigint, revenue double, "
                    "price_sum double, prices bigint")


def _month() -> Column:
    return F.date_format("date", "yyyy-MM")


def latest(spark: SparkSession, path: str) -> int | None:
    return max(versions(spark, path), default=None)


def publish_lines(spark: SparkSession, path: str, lines: DataFrame, label: str | None = None) -> int:
    """A new version of the daily table with ``lines`` merged in: of each store, product and day the latest line.

    ``lines`` has the columns of ``DAILY`` and no null keys. Merging lines again changes no row.
    """
    base = latest(spark, path)
    lines = lines.select(DAILY.fieldNames())
    months = [r[0] for r in lines.select(_month()).distinct().collect()]
    current = read_version(spark, path, DAILY, base, months)
    return publish_version(spark, path, latest_line_per_key(current.unionByName(lines)), _month(), base, label)


def _changed(spark: SparkSession, path: str, old: int | None, new: int | None) -> list[str]:
    """Months whose rows a version doesn't share with an earlier one."""
    before, now = (describe(spark, path, n)["parts"] for n in (old, new))
    return [m for m, folder in now.items() if before.get(m) != folder]


def version_changes(spark: SparkSession, path: str) -> DataFrame:
    """(label, rows, added, changed, units) of each version: its rows, keys that are new or have another line, units sold."""
    numbers, sides = versions(spark, path), []
    for base, number in zip([None, *numbers], numbers):
        months = _changed(spark, path, base, number)
        for side, n in (("old", base), ("new", number)):
            sides.append(read_version(spark, path, DAILY, n, months).select(
                F.lit(number).alias("number"), F.lit(side).alias("side"), *DAILY_KEY, "ingest_seq", "units_sold"))
    labels = spark.createDataFrame([(n, describe(spark, path, n)["label"]) for n in numbers], "number int, label string")
    if not sides:
        return labels.selectExpr("label", *[f"0L as {c}" for c in ("rows", "added", "changed", "units")])
    of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    keys = reduce(DataFrame.unionAll, sides).groupBy("number", *DAILY_KEY).agg(
        of("old", "ingest_seq").alias("old"), of("new", "ingest_seq").alias("new"),
        (F.coalesce(of("new", "units_sold"), F.lit(0)) - F.coalesce(of("old", "units_sold"), F.lit(0))).alias("more"))
    steps = keys.groupBy("number").agg(F.count_if(F.col("old").isNull()).alias("added"),
                                       F.count_if(F.col("old") != F.col("new")).alias("changed"), F.sum("more").alias("more"))
    so_far = Window.orderBy("number")  # one row for each version
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return labels.join(steps, "number", "left").select(
        "label", total("added").alias("rows"), zero("added"), zero("changed"), total("more").alias("units"))


def month_figures(lines: DataFrame) -> DataFrame:
    """Figures of each month and level: all lines, day, week, month, store, product and promotion."""
    text = lambda day: F.date_format(day, "yyyy-MM-dd")
    levels = {"total": F.lit("ALL"), "day": text("date"), "week": text(F.date_trunc("week", "date")),
              "month": text(F.trunc("date", "month")), "store": F.col("store_id"), "product": F.col("product_id"),
              "promotion": F.when(F.col("holiday_or_promo_flag") == 1, "Promotion").otherwise("Regular")}
    cells = F.inline(F.array(*[F.struct(F.lit(k).alias("level"), v.alias("value")) for k, v in levels.items()]))
    return lines.select(_month().alias("month"), "units_sold", "price", cells).groupBy("month", "level", "value").agg(
        F.count("*").alias("lines"), F.sum("units_sold").alias("units"),
        F.coalesce(F.sum(F.col("units_sold") * F.col("price")), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("price_sum"), F.count("price").alias("prices"))


def refresh_figures(spark: SparkSession, daily_path: str, figures_path: str) -> None:
    """Bring the stored figures up to the latest version of the daily table.

    The label of each version of the figures is the number of the daily version
    it stands for, so a refresh that was stopped is made up for by the next.
    """
    base, now = latest(spark, figures_path), latest(spark, daily_path)
    done = describe(spark, figures_path, base)["label"]
    months = _changed(spark, daily_path, None if done is None else int(done), now)
    if months:
        rows = month_figures(read_version(spark, daily_path, DAILY, now, months))
        publish_version(spark, figures_path, rows, F.col("month"), base, str(now))


def current_figures(spark: SparkSession, figures_path: str) -> DataFrame:
    """(level, value, lines, units, revenue, mean_price) over all months."""
    rows = read_version(spark, figures_path, FIGURES, latest(spark, figures_path))
    return rows.groupBy("level", "value").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
        F.try_divide(F.sum("price_sum"), F.sum("prices")).alias("mean_price"))
