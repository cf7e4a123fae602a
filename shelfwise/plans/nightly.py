"""Nightly update of the action table from newly delivered lines and forecasts only.

Three small tables pass from one delivery to the next: the last cleaned line,
whose values fill NULLs of later lines; each series' most recent rows, as many
as its features look back on; and each series' current forecast. None of them
grows with the length of the feed's history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import clean_standard
from shelfwise.operators.features import LOOK_BACK
from shelfwise.operators.forecasts import latest_run_per_series
from shelfwise.plans.replenishment import DEFAULT_AS_OF, KEY, daily_actions
from shelfwise.sources.tables import write_stage

ACTIONS = [*KEY, "date", "forecast_7_day_demand", "current_inventory", "inventory_cover_days", "risk_bucket",
           "recommended_action", "recommended_quantity", "approval_required"]


def _last_line(cleaned: DataFrame) -> DataFrame:
    last = F.max_by(F.struct(*cleaned.columns), "ingest_seq")
    return cleaned.agg(last.alias("last")).filter(F.col("last").isNotNull()).select("last.*")


def _recent_rows(cleaned: DataFrame) -> DataFrame:
    """The last rows of each series; Spark keeps only these of each task before it shuffles."""
    latest_first = Window.partitionBy(*KEY).orderBy(F.desc("date"), F.desc("ingest_seq"))
    rows = cleaned.filter(F.col("date").isNotNull()).withColumn("_back", F.row_number().over(latest_first))
    return rows.filter(F.col("_back") <= LOOK_BACK).drop("_back")


def take_delivery(spark: SparkSession, lines: DataFrame, runs: DataFrame, out: str, before: str | None = None,
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Bring the action table up to date with one delivery of feed lines and forecast runs.

    ``before`` is the folder that the previous delivery wrote (none for the
    first), ``out`` a new one. Lines arrive in ``ingest_seq`` order; those
    taken in before are passed over, so a repeated delivery changes nothing,
    and one that was interrupted is repeated with the same ``before``. The
    result equals a daily run over everything delivered so far.
    """
    last = None
    if before:
        last = spark.read.parquet(f"{before}/last_line")
        taken = last.first()
        if taken is None:
            last = None
        else:
            lines = lines.filter(F.col("ingest_seq") > taken["ingest_seq"])
        runs = runs.unionByName(spark.read.parquet(f"{before}/forecast"))
    write_stage(clean_standard(lines, previous=last), f"{out}/new_lines")
    new = spark.read.parquet(f"{out}/new_lines")
    write_stage(_last_line(new if last is None else new.unionByName(last)), f"{out}/last_line")
    recent = new.unionByName(spark.read.parquet(f"{before}/recent")) if before else new
    write_stage(_recent_rows(recent), f"{out}/recent")
    write_stage(latest_run_per_series(runs), f"{out}/forecast")
    actions = daily_actions(spark.read.parquet(f"{out}/recent"), spark.read.parquet(f"{out}/forecast"), as_of)
    write_stage(actions.select(ACTIONS), f"{out}/actions")
    return spark.read.parquet(f"{out}/actions")
