from datetime import datetime

from pyspark.sql import functions as F

from shelfwise.plans.nightly import ACTIONS, take_delivery
from shelfwise.plans.replenishment import DEFAULT_AS_OF, daily_actions
from shelfwise.operators.cleaning import clean_standard
from shelfwise.operators.forecasts import latest_supplied_forecast
from tests.helpers import feed, feed_row

RUNS = "forecast_id long, run_at timestamp_ntz, store_id string, product_id string, " \
       "forecast_7_day_demand double, model_used string"


def test_deliveries_end_in_the_actions_of_one_run_over_all(spark, out_dir):
    # Invented lines: a NULL price to fill from an earlier delivery, a late line, a correction and a negative last line.
    lines = [feed_row(i, f"2024-01-{1 + i // 2:02d}", product=f"P{i % 2}", units=3 + i % 5, stock=40 + i)
             for i in range(40)]
    lines += [feed_row(40, None, product="P1", units=9, stock=5, price=None, category=None, promo=None),
              feed_row(41, "2024-01-18", product="P0", units=90), feed_row(42, "2024-01-20", product="P0", units=1),
              feed_row(43, "2024-01-21", product="P0", units=-1)]
    runs = [(1, datetime(2024, 1, 1), "S00001", "P0", 50.0, "a"), (2, datetime(2024, 1, 2), " S00001", "P0", 70.0, "b"),
            (3, datetime(2024, 1, 2), "S00001", "P1", None, "b"), (4, datetime(2024, 1, 1), "S00001", "P1", 8.0, None)]
    lines, runs = feed(spark, lines), spark.createDataFrame(runs, RUNS)
    whole = daily_actions(clean_standard(lines), latest_supplied_forecast(runs), DEFAULT_AS_OF).select(ACTIONS)
    expected = sorted(map(tuple, whole.collect()))
    assert len(expected) == 2
    before = None
    # (lines after, up to; runs after, up to): none at first, one delivery twice, one without lines.
    for k, (a, b, c, d) in enumerate([(-1, -1, 0, 0), (-1, 39, 0, 1), (39, 41, 1, 3), (39, 41, 1, 3), (41, 41, 3, 4),
                                      (41, 43, 4, 4)]):
        actions = take_delivery(spark, lines.filter(F.col("ingest_seq").between(a + 1, b)),
                                runs.filter(F.col("forecast_id").between(c + 1, d)), f"{out_dir}/{k}", before)
        before = f"{out_dir}/{k}"
    assert sorted(map(tuple, actions.collect())) == expected
