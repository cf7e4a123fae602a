"""What past runs would have said, from only what had been delivered by then."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import strip_ws
from shelfwise.operators.actions import add_recommendations
from shelfwise.operators.risk import add_risk_columns

KEY = ["store_id", "product_id"]
#: Rows in the mean of sales that risk is based on.
MEAN_ROWS = 7


def _first_run_after(time: str, first: datetime) -> Column:
    """Number of the first weekly run that sees what came at ``time``; the run at ``first`` has number 0.

    Counted in calendar days, so no time zone takes part.
    """
    since_midnight = F.expr(f"make_dt_interval(0, {first.hour}, {first.minute}, {first.second})")
    days = F.date_diff((F.col(time) - since_midnight).cast("date"), F.lit(first.date()))
    return F.greatest(F.floor(days / 7) + 1, F.lit(0)).cast("int")


def rows_seen_by_runs(cleaned: DataFrame, first: datetime, runs: int) -> DataFrame:
    """Each run's latest row of every series, with ``run`` and the 7-row mean of sales at that time.

    A row is among the last seven of a run from its arrival until seven later
    ones have arrived, which is so at the latest when the seven next to it have.
    So it is copied to those few runs only, not to all that could see it.
    """
    series = Window.partitionBy(*KEY).orderBy("date", "ingest_seq")
    following = series.rowsBetween(1, MEAN_ROWS)
    arrived = cleaned.filter("date is not null and received_at is not null") \
        .withColumn("_from", _first_run_after("received_at", first))
    replaced = F.when(F.count("_from").over(following) == MEAN_ROWS, F.max("_from").over(following))
    spans = arrived.withColumn("_until", F.least(F.coalesce(replaced, F.lit(runs)), F.lit(runs)) - 1) \
        .filter("_from <= _until")
    seen = spans.withColumn("run", F.explode(F.sequence("_from", "_until"))).drop("_from", "_until")
    newest_first = Window.partitionBy(*KEY, "run").orderBy(F.desc("date"), F.desc("ingest_seq"))
    last = seen.withColumn("_age", F.row_number().over(newest_first)).filter(F.col("_age") <= MEAN_ROWS)
    mean = F.avg("units_sold").over(Window.partitionBy(*KEY, "run"))
    return last.withColumn("rolling_7_day_avg_sales", mean).filter("_age = 1").drop("_age")


def _with_forecast(rows: DataFrame, forecasts: DataFrame, first: datetime) -> DataFrame:
    """Each row with the last forecast delivered before its run, or 0."""
    delivered = forecasts.filter(F.col("forecast_7_day_demand").isNotNull()).groupBy(
        strip_ws("store_id").alias("store_id"), strip_ws("product_id").alias("product_id"),
        _first_run_after("run_at", first).alias("run")).agg(
        F.max_by("forecast_7_day_demand", F.struct("run_at", "forecast_id")).alias("_forecast"))
    # Rows and forecasts of a series in one order of time: the last forecast carries on.
    both = rows.withColumn("_is_row", F.lit(True)).unionByName(delivered, allowMissingColumns=True)
    so_far = Window.partitionBy(*KEY).orderBy("run").rangeBetween(Window.unboundedPreceding, 0)
    known = F.last("_forecast", ignorenulls=True).over(so_far)
    return both.withColumn("forecast_7_day_demand", F.coalesce(known, F.lit(0.0))) \
        .filter("_is_row").drop("_is_row", "_forecast")


def weekly_actions(cleaned: DataFrame, forecasts: DataFrame, first: datetime, runs: int) -> DataFrame:
    """The action table of ``runs`` weekly runs from ``first`` on, one row per run and series that it sees.

    A run sees lines and forecasts that arrived before it. Values that cleaning
    filled in are those of the table given.
    """
    columns = [*KEY, "ingest_seq", "date", "received_at", "category", "inventory_level", "units_sold",
               "holiday_or_promo_flag"]
    rows = rows_seen_by_runs(cleaned.select(columns), first, runs)
    actions = add_recommendations(add_risk_columns(_with_forecast(rows, forecasts, first)), first)
    run_at = F.lit(first).cast("timestamp_ntz") + F.col("run") * F.lit(timedelta(days=7))
    return actions.withColumn("run_at", run_at).withColumn(
        "action_id", F.concat_ws("_", *KEY, F.date_format("run_at", "yyyyMMddHHmmss")))
