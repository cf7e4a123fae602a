"""Small tables, all invented, with results worked out by hand."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shelfwise.operators.cleaning import clean_standard
from shelfwise.operators.forecasts import latest_supplied_forecast
from shelfwise.operators.ledger import reconcile
from shelfwise.operators.outcomes import bucket_hit_rates
from shelfwise.operators.past_runs import weekly_actions
from shelfwise.operators.transfers import stock_transfers
from shelfwise.plans.planning import FIRST_RUN, backfill_weekly_actions
from shelfwise.plans.replenishment import daily_actions
from tests.helpers import feed, feed_row

INF = float("inf")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_spare_stock_covers_the_shortest_store_first(spark):
    columns = "product_id string, store_id string, risk_bucket string, recommended_quantity long, " \
              "current_inventory long, inventory_cover_days double, warning_below double, rolling_7_day_avg_sales double"
    actions = [
        ("P", "A", "Warning", 10, 5, 4.0, 5.0, 1.0), ("P", "B", "Critical", 7, 1, 1.0, 5.0, 1.0),
        ("P", "C", "Normal", 0, 19, 9.0, 5.0, 2.1),      # spares 8 (of 8.5)
        ("P", "D", "Overstock", 99, 7, INF, 5.0, 0.0),   # spares 7, and goes first
        ("P", "E", "Normal", 0, 10, 5.0, 5.0, 2.0),      # just at its warning level
        ("P", "F", "Critical", 0, 0, 0.0, 5.0, 1.0),     # short, but needs nothing
        ("Q", "A", "Critical", 3, 0, 0.0, 5.0, 1.0),     # no other store has it
        ("R", "A", "Overstock", 0, 50, None, 5.0, 1.0)]  # nobody needs it
    assert _rows(stock_transfers(spark.createDataFrame(actions, columns))) == sorted([
        ("P", "D", "B", 7), ("P", "C", "A", 8), ("P", None, "A", 2), ("Q", None, "A", 3)], key=repr)


def test_many_stores_give_what_a_queue_gives(spark):
    columns = "product_id string, store_id string, risk_bucket string, recommended_quantity long, " \
              "current_inventory long, inventory_cover_days double, warning_below double, rolling_7_day_avg_sales double"
    actions = [(f"P{i % 3}", f"S{i:03d}", "Critical" if i % 2 else "Normal", (i * 7) % 12, (i * 5) % 13,
                float(i % 4), 0.0, 1.0) for i in range(150)]
    expected = []
    for product in ("P0", "P1", "P2"):
        own = [a for a in actions if a[0] == product]
        givers = [[a[1], a[4]] for a in sorted(own, key=lambda a: (-a[5], a[1])) if a[2] == "Normal" and a[4]]
        for taker in sorted(own, key=lambda a: (a[5], a[1])):
            need = taker[3] if taker[2] == "Critical" else 0
            while need and givers:
                units = min(need, givers[0][1])
                expected.append((product, givers[0][0], taker[1], units))
                need, givers[0][1] = need - units, givers[0][1] - units
                if not givers[0][1]:
                    givers.pop(0)
            if need:
                expected.append((product, None, taker[1], need))
    assert _rows(stock_transfers(spark.createDataFrame(actions, columns))) == sorted(expected, key=repr)


def test_bucket_hit_rates_look_seven_days_ahead(spark):
    columns = "store_id string, product_id string, date string, ingest_seq long, category string, risk_bucket string, " \
              "units_sold long, inventory_level long"
    rows = [("S", "P", "2024-01-01", 1, "c", "Critical", 9, 1),   # corrected by the next line
            ("S", "P", "2024-01-01", 2, "c", "Critical", 1, 5),   # followed on the 3rd, two days ahead
            ("S", "P", "2024-01-03", 3, "c", "Critical", 9, 5),   # its own stock-out doesn't count for it
            ("S", "P", "2024-01-10", 4, "c", "Normal", 9, 5),     # seven days after the 3rd; nothing follows
            ("S", "Q", "2024-01-01", 5, None, "Normal", 1, 5),    # the next line is eight days later
            ("S", "Q", "2024-01-09", 6, None, "Normal", 9, 5)]
    risk = spark.createDataFrame(rows, columns).withColumn("date", F.to_date("date"))
    assert _rows(bucket_hit_rates(risk)) == sorted([
        ("c", "Critical", 2, 2, 2, 1.0, 4.5), ("c", "Normal", 1, 0, 0, None, None),
        (None, "Normal", 2, 0, 0, None, None)], key=repr)


def test_weekly_runs_equal_runs_over_what_had_arrived(spark):
    first, runs = datetime(2024, 1, 8, 6), 9
    # Lines of ten weeks; each fifth arrives up to five weeks late, one exactly at a run, and days are corrected.
    lines = []
    for i in range(140):
        day = datetime(2024, 1, 1) + timedelta(days=i // 2)
        late = timedelta(days=(i * 11) % 35) if i % 5 == 0 else timedelta(hours=20)
        lines.append(feed_row(i, f"{day:%Y-%m-%d}", product=f"P{i % 2}", units=i * 7 % 23, stock=30 + i % 50,
                              promo=i % 3 % 2, received=day + late))
    lines += [feed_row(140, "2024-01-20", product="P0", units=80, received=first + timedelta(days=21)),
              feed_row(141, "2024-02-02", product="P1", units=70, received=datetime(2024, 2, 20)),
              feed_row(142, "2024-02-20", product="new", received=datetime(2024, 2, 20))]
    forecasts = [(k, first + timedelta(days=5 * k - 9), " S00001", f"P{k % 2}", None if k == 4 else 20.0 * k, "m")
                 for k in range(12)]
    forecasts = spark.createDataFrame(forecasts, "forecast_id long, run_at timestamp_ntz, store_id string, "
                                                 "product_id string, forecast_7_day_demand double, model_used string")
    cleaned = clean_standard(feed(spark, lines)).cache()
    columns = ["action_id", "store_id", "product_id", "date", "forecast_7_day_demand", "current_inventory",
               "inventory_cover_days", "risk_bucket", "recommended_action", "recommended_quantity", "approval_required"]
    expected = []
    for k in range(runs):
        at = first + timedelta(days=7 * k)
        seen = cleaned.filter(F.col("received_at") < F.lit(at).cast("timestamp_ntz"))
        known = latest_supplied_forecast(forecasts.filter(F.col("run_at") < F.lit(at).cast("timestamp_ntz")))
        expected += [(at, *r) for r in daily_actions(seen, known, at).select(columns).collect()]
    found = weekly_actions(cleaned, forecasts, first, runs).select("run_at", *columns)
    assert len(expected) > 2 * runs
    assert _rows(found) == sorted(expected, key=repr)


def test_a_rerun_replaces_its_own_runs_only(spark, data_dir, out_dir):
    path = f"{out_dir}/actions"
    before = _rows(backfill_weekly_actions(spark, data_dir, path, runs=5))
    again = _rows(backfill_weekly_actions(spark, data_dir, path, FIRST_RUN + timedelta(days=14), 2))
    assert again and {r[0] for r in again} == {FIRST_RUN + timedelta(days=d) for d in (14, 21)}
    stored = spark.read.parquet(path).drop("run_day")
    assert _rows(stored) == before


def test_reconcile_tells_where_each_action_stands(spark):
    day = [datetime(2024, 1, d) for d in range(1, 9)]
    shown = spark.createDataFrame([("open", True), ("quiet", False), ("done", True), ("odd", True), ("lost", False)],
                                  "action_id string, approval_required boolean")
    clicks = spark.createDataFrame(
        [(1, "odd", "approve", day[1]), (2, "odd", " Reject ", day[2]), (3, "odd", "approve?", day[3]),
         (4, "lost", "APPROVE", day[1]), (5, "open", "later", day[1]), (6, "unseen", None, day[1]),
         (7, "tie", "approve", day[1]), (8, "tie", "reject", day[1])],
        "decision_id long, action_id string, decision string, decided_at timestamp_ntz")
    ledger = spark.createDataFrame(
        [("done", "approved", day[1]), ("done", "approved", day[1]), ("odd", "rejected", day[1]),
         ("odd", "approved", day[4]), ("tie", "approved", day[1]), ("tie", "rejected", day[1])],
        "action_id string, approval_status string, approval_timestamp timestamp_ntz")
    assert _rows(reconcile(shown, clicks, ledger)) == sorted([
        ("open", True, True, None, None, "open"), ("quiet", True, False, None, None, "none needed"),
        ("done", True, True, None, "approved", "closed"), ("odd", True, True, "rejected", "approved", "conflict"),
        ("lost", True, False, "approved", None, "not recorded"), ("unseen", False, None, None, None, "none needed"),
        ("tie", False, None, "rejected", "rejected", "closed")], key=repr)
