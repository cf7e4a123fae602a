"""What happened afterwards: sales after approvals and after delivered forecasts.

Both reports look at a few days around an event. Each event is expanded into
those days and joined to daily sales on (store, product, date), so the join
shuffles evenly even if one series has very many events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import half_even, strip_ws

DAY_KEY = ["store_id", "product_id", "date"]
WEEK = 7


def daily_sales(cleaned: DataFrame) -> DataFrame:
    """Units and stock per series and day, from the day's last line."""
    return cleaned.filter(F.col("date").isNotNull()).groupBy(*DAY_KEY).agg(
        F.max_by(F.struct("units_sold", "inventory_level"), "ingest_seq").alias("_last")) \
        .select(*DAY_KEY, "_last.*")


def approval_outcomes(ledger: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Stock-out days in the week before and the week after each decision.

    Ledger rows that are equal in every column count once. Decisions of the
    same series, day, action and outcome are counted before they are expanded.
    """
    decisions = ledger.dropDuplicates().groupBy(
        strip_ws("store_id").alias("store_id"), strip_ws("product_id").alias("product_id"),
        F.to_date("approval_timestamp").alias("decided_on"), "recommended_action", "approval_status").agg(
        F.count(F.lit(1)).alias("n"))
    offsets = [i for i in range(-WEEK, WEEK + 1) if i]
    around = decisions.withColumn("offset", F.explode(F.lit(offsets))) \
        .withColumn("date", F.date_add("decided_on", F.col("offset")))
    sales = daily_sales(cleaned).select(*DAY_KEY, (F.col("units_sold") > F.col("inventory_level")).alias("stockout"))

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")

    before, seen = F.col("offset") < 0, F.col("stockout").isNotNull()
    counts = around.join(sales, DAY_KEY, "left").groupBy("recommended_action", "approval_status").agg(
        total(F.col("offset") == 1).alias("decisions"),
        total(before & seen).alias("days_before"), total(before & F.col("stockout")).alias("stockouts_before"),
        total(~before & seen).alias("days_after"), total(~before & F.col("stockout")).alias("stockouts_after"))

    def rate(when):
        return half_even(F.try_divide(F.col(f"stockouts_{when}"), F.col(f"days_{when}")), 4).alias(f"rate_{when}")

    return counts.select("recommended_action", "approval_status", "decisions", "days_before", "stockouts_before",
                         rate("before"), "days_after", "stockouts_after", rate("after"))


def forecast_run_accuracy(runs: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Delivered seven-day forecasts against the sales of the seven days from the run day on.

    Per series and day the last delivered forecast counts. It is scored only if
    all seven days have sales.
    """
    forecasts = runs.filter(F.col("forecast_7_day_demand").isNotNull()).groupBy(
        strip_ws("store_id").alias("store_id"), strip_ws("product_id").alias("product_id"),
        F.to_date("run_at").alias("run_date")).agg(
        F.max_by(F.struct(F.col("forecast_7_day_demand").alias("forecast"), "model_used"),
                 F.struct("run_at", "forecast_id")).alias("_last")).select("store_id", "product_id", "run_date", "_last.*")
    days = forecasts.withColumn("date", F.explode(F.sequence("run_date", F.date_add("run_date", WEEK - 1))))
    weeks = days.join(daily_sales(cleaned), DAY_KEY, "left") \
        .groupBy("store_id", "product_id", "run_date", "model_used", "forecast").agg(
        F.count("units_sold").alias("days"), F.sum("units_sold").alias("units"))
    actual = F.when(F.col("days") == WEEK, F.col("units"))
    scored = weeks.select("run_date", "model_used", actual.alias("actual"),
                          F.when(actual.isNotNull(), F.col("forecast")).alias("forecast"))
    error = F.col("forecast") - F.col("actual")
    return scored.groupBy("run_date", "model_used").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("actual").alias("scored"),
        F.coalesce(F.sum("forecast"), F.lit(0.0)).alias("forecast_units"),
        F.coalesce(F.sum("actual"), F.lit(0)).cast("long").alias("actual_units"),
        half_even(F.avg(F.abs(error)), 3).alias("mae"), half_even(F.sqrt(F.avg(error * error)), 3).alias("rmse"),
        half_even(F.sum(F.abs(error)) / F.greatest(F.sum(F.abs("actual")).cast("double"), F.lit(1e-8)), 4)
        .alias("wmape")) \
        .withColumn("wmape", F.when(F.col("scored") > 0, F.col("wmape")))


def bucket_hit_rates(risk: DataFrame) -> DataFrame:
    """How often each risk bucket was followed by a stock-out day within a week, per category.

    ``risk`` has a row per line of the feed, with ``units_sold``; the last line
    of a day counts. Days without a line say nothing, so a rate is over the rows
    that have any line in the seven days after them. One order of each series
    serves both steps, which is the one its features were made in.
    """
    series = Window.partitionBy("store_id", "product_id").orderBy("date", "ingest_seq")
    next_date = F.lead("date").over(series)
    days = risk.withColumn("_next", next_date).filter(F.col("_next").isNull() | (F.col("_next") > F.col("date"))) \
        .withColumn("_day", F.unix_date("date"))
    week_after = Window.partitionBy("store_id", "product_id").orderBy("_day").rangeBetween(1, WEEK)
    stockout_day = F.when(F.col("units_sold") > F.col("inventory_level"), F.col("_day"))
    seen = days.select("category", "risk_bucket", (F.count("_day").over(week_after) > 0).alias("observed"),
                       (F.min(stockout_day).over(week_after) - F.col("_day")).alias("ahead"))
    return seen.groupBy("category", "risk_bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("observed").alias("observed"), F.count("ahead").alias("followed"),
        F.avg("ahead").alias("mean_days_ahead")).select(
        "category", "risk_bucket", "rows", "observed", "followed",
        half_even(F.try_divide(F.col("followed"), F.col("observed")), 4).alias("hit_rate"), "mean_days_ahead")
