"""Jobs around the risk rule: does it work, what would it have said before, and can stores help each other out."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.actions import add_recommendations
from shelfwise.operators.outcomes import bucket_hit_rates
from shelfwise.operators.past_runs import weekly_actions
from shelfwise.operators.transfers import stock_transfers
from shelfwise.operators.upsert import replace_partitions
from shelfwise.plans.replenishment import (DAILY_RUN_COLUMNS, DEFAULT_AS_OF, _action_sql, _written, cleaned_daily,
                                           latest_risk_rows, risk_rows)
from shelfwise.plans.sql_common import (CLEANED_CTE, LATEST_RISK_CTE, RISK_CTE, _strip,
                                        rnd)
from shelfwise.session import new_run_dir
from shelfwise.sources.tables import read_input

#: The first of the weekly runs, and how many there are.
FIRST_RUN = datetime(2022, 1, 3, 6)
WEEKLY_RUNS = 104
WEEKLY_COLUMNS = ["run_at", *[c for c in DAILY_RUN_COLUMNS if c != "approval_status"]]


def risk_bucket_hit_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each risk bucket was followed by a stock-out within seven days, per category."""
    return bucket_hit_rates(risk_rows(spark, root))


def stock_transfer_plan(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write which store covers whose shortage today; rows without a giving store are to be ordered."""
    actions = add_recommendations(latest_risk_rows(spark, root), DEFAULT_AS_OF)
    return _written(spark, stock_transfers(actions), "transfers", out_path)


def backfill_weekly_actions(spark: SparkSession, root: str, out_path: str | None = None,
                            first: datetime = FIRST_RUN, runs: int = WEEKLY_RUNS) -> DataFrame:
    """Write the action table as each weekly run would have made it, and return these runs.

    Runs lie in folders by their day. Writing them again replaces those, and
    leaves other runs at ``out_path`` as they are.
    """
    out = out_path or f"{new_run_dir(spark, 'weekly_actions')}/actions"
    actions = weekly_actions(cleaned_daily(spark, root), read_input(spark, root, "forecast_runs"), first, runs) \
        .select(WEEKLY_COLUMNS).withColumn("run_day", F.to_date("run_at"))
    # Files of even size: a run's rows are put together, and a large run is split again.
    replace_partitions(actions.hint("rebalance", "run_day"), out, "run_day")
    last = F.date_add(F.lit(first.date()), 7 * (runs - 1))
    return spark.read.schema(actions.schema).parquet(out) \
        .filter(F.col("run_day").between(F.lit(first.date()), last)).drop("run_day")


# ---------------------------------------------------------------- DuckDB SQL

RISK_BUCKET_HIT_RATES_SQL = "WITH " + RISK_CTE + (
    ", days AS (SELECT * FROM risk QUALIFY row_number() OVER (PARTITION BY store_id, product_id, date "
    "ORDER BY ingest_seq DESC) = 1), "
    "after AS (SELECT d.store_id, d.product_id, d.date, any_value(d.category) AS category, "
    "any_value(d.risk_bucket) AS risk_bucket, count(n.date) > 0 AS observed, "
    "min(n.date) FILTER (WHERE n.units_sold > n.inventory_level) - d.date AS ahead FROM days d LEFT JOIN days n "
    "ON n.store_id = d.store_id AND n.product_id = d.product_id AND n.date > d.date AND n.date <= d.date + 7 "
    "GROUP BY d.store_id, d.product_id, d.date) "
    "SELECT category, risk_bucket, count(*) AS rows, count(*) FILTER (WHERE observed) AS observed, "
    "count(ahead) AS followed, " + rnd("count(ahead) / nullif(count(*) FILTER (WHERE observed), 0)", 4)
    + " AS hit_rate, avg(ahead) AS mean_days_ahead FROM after GROUP BY category, risk_bucket")

# Both queues as spans on a line of units; a transfer is where two spans overlap.
STOCK_TRANSFER_PLAN_SQL = "WITH " + LATEST_RISK_CTE + (
    ", acts AS (SELECT *, " + _action_sql(DEFAULT_AS_OF) + " FROM latest_risk), "
    "takers AS (SELECT product_id, store_id, recommended_quantity AS size, sum(size) OVER (PARTITION BY product_id "
    "ORDER BY inventory_cover_days, store_id ROWS UNBOUNDED PRECEDING) AS stop FROM acts "
    "WHERE risk_bucket IN ('Critical', 'Warning') AND recommended_quantity > 0), "
    "spare AS (SELECT *, CAST(floor(inventory_level - warning_below * rolling_7_day_avg_sales) AS BIGINT) AS size "
    "FROM acts WHERE risk_bucket IN ('Normal', 'Overstock')), "
    "givers AS (SELECT product_id, store_id, size, sum(size) OVER (PARTITION BY product_id "
    "ORDER BY inventory_cover_days DESC NULLS LAST, store_id ROWS UNBOUNDED PRECEDING) AS stop FROM spare WHERE size > 0), "
    "moved AS (SELECT t.product_id, g.store_id AS from_store, t.store_id AS to_store, "
    "least(t.stop, g.stop) - greatest(t.stop - t.size, g.stop - g.size) AS units FROM takers t JOIN givers g "
    "ON t.product_id = g.product_id AND t.stop - t.size < g.stop AND g.stop - g.size < t.stop), "
    "plan AS (SELECT * FROM moved UNION ALL SELECT t.product_id, NULL, t.store_id, t.size - coalesce((SELECT "
    "sum(m.units) FROM moved m WHERE m.product_id = t.product_id AND m.to_store = t.store_id), 0) FROM takers t) "
    "SELECT product_id, from_store, to_store, CAST(units AS BIGINT) AS units FROM plan WHERE units > 0")

_THRESHOLDS = LATEST_RISK_CTE[LATEST_RISK_CTE.index("thresholds("):LATEST_RISK_CTE.index(", latest_risk AS")]
BACKFILL_WEEKLY_ACTIONS_SQL = "WITH " + CLEANED_CTE + (
    f", runs AS (SELECT TIMESTAMP '{FIRST_RUN}' + to_days(CAST(7 * i AS INTEGER)) AS run_at "
    f"FROM range({WEEKLY_RUNS}) r(i)), "
    "seen AS (SELECT r.run_at, c.*, row_number() OVER w AS age, avg(units_sold) OVER (w ROWS BETWEEN CURRENT ROW AND 6 "
    "FOLLOWING) AS rolling_7_day_avg_sales FROM runs r JOIN cleaned c ON c.received_at < r.run_at "
    "WHERE c.date IS NOT NULL WINDOW w AS (PARTITION BY r.run_at, store_id, product_id ORDER BY date DESC, "
    "ingest_seq DESC)), "
    "features AS (SELECT * FROM seen WHERE age = 1), "
    "latest_fc AS (SELECT r.run_at, " + _strip("store_id") + " AS store_id, " + _strip("product_id") + " AS product_id, "
    "arg_max(forecast_7_day_demand, (f.run_at, f.forecast_id)) AS forecast_7_day_demand FROM runs r "
    "JOIN forecast_runs f ON f.run_at < r.run_at WHERE forecast_7_day_demand IS NOT NULL GROUP BY ALL), "
    + _THRESHOLDS.replace("USING (store_id, product_id)", "USING (run_at, store_id, product_id)")
    + " SELECT " + ", ".join(WEEKLY_COLUMNS) + " FROM (SELECT *, " + _action_sql(DEFAULT_AS_OF).replace(
        f"_{DEFAULT_AS_OF:%Y%m%d%H%M%S}'", "_' || strftime(run_at, '%Y%m%d%H%M%S')") + " FROM risk)")
