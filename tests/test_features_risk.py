import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.actions import (add_recommendations, buffered_action_plan, explanation,
                                         recommended_action, reorder_quantity)
from shelfwise.operators.features import add_features, add_features_complete, latest_per_series, mark_latest
from shelfwise.operators.risk import days_of_cover, risk_bucket, threshold_columns
from shelfwise.operators.cleaning import clean_standard
from tests.helpers import feed, feed_row

SALES = [12, 15, 9, 20, 18, 14, 11, 25, 22, 19]
STOCK = [100, 88, 79, 59, 41, 27, 16, 10, 31, 50]
PRICE = [9.99, 9.99, 9.99, 8.99, 8.99, 8.99, 8.99, 8.99, 9.99, 9.99]


def ten_day_series(spark):
    start = date(2024, 1, 1)
    rows = [feed_row(i + 1, str(start + timedelta(days=i)), units=SALES[i], stock=STOCK[i],
                     price=PRICE[i]) for i in range(10)]
    # An interleaved second series must not disturb the first.
    rows += [feed_row(100 + i, str(start + timedelta(days=i)), product="P000009", units=1, stock=1)
             for i in range(10)]
    return clean_standard(feed(spark, rows))


def test_ten_day_features(spark):
    rows = sorted(add_features(ten_day_series(spark)).filter(F.col("product_id") == "P000001")
                  .collect(), key=lambda r: r["date"])
    assert [r["lag_7_day_sales"] for r in rows] == [None] * 7 + [12, 15, 9]
    means = [12, 13.5, 12, 14, 14.8, 14.6667, 14.1429, 16, 17, 18.4286]
    assert [round(r["rolling_7_day_avg_sales"], 4) for r in rows] == means
    assert [r["inventory_cover_days"] for r in rows] == [8.33, 6.52, 6.58, 4.21, 2.77, 1.84, 1.13,
                                                       0.62, 1.82, 2.71]
    change = [round(r["price_change_pct"], 4) for r in rows]
    assert change == [0, 0, 0, -10.0100, 0, 0, 0, 0, 11.1235, 0]
    assert rows[0]["day_of_week"] == 0 and rows[5]["is_weekend"] == 1
    assert rows[0]["week_of_year"] == 1 and rows[0]["month"] == 1


def test_price_change_zero_cases(spark):
    rows = [feed_row(i + 1, f"2024-01-0{i + 1}", price=p) for i, p in enumerate([0.0, 0.0, 5.0, -1.0])]
    got = sorted(add_features(clean_standard(feed(spark, rows))).collect(), key=lambda r: r["date"])
    assert [r["price_change_pct"] for r in got][:3] == [0.0, 0.0, math.inf]
    comp = sorted(add_features_complete(feed(spark, rows).withColumn("date", F.to_date("date")))
                  .collect(), key=lambda r: r["date"])
    assert [r["price_change"] for r in comp] == [0.0, 0.0, 0.0, -1.2]


def test_latest_per_series(spark):
    latest = latest_per_series(add_features(ten_day_series(spark)))
    assert {(r["product_id"], r["date"]) for r in latest.collect()} == {
        ("P000001", date(2024, 1, 10)), ("P000009", date(2024, 1, 10))}


def test_marked_rows_are_found_without_a_shuffle(spark, out_dir):
    features = add_features(ten_day_series(spark), encode=False)
    mark_latest(features).write.parquet(f"{out_dir}/features")
    latest = latest_per_series(spark.read.parquet(f"{out_dir}/features"))
    assert sorted(latest.collect()) == sorted(latest_per_series(features).collect())
    assert latest.columns == features.columns
    assert "Exchange" not in latest._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("cover,category,bucket", [
    (1.99, None, "Critical"), (2.0, None, "Warning"), (5.0, None, "Normal"), (21.0, None, "Normal"),
    (21.01, None, "Overstock"), (math.inf, None, "Overstock"), (None, None, "Overstock"),
    (8.0, "Groceries", "Normal"), (8.0, "Furniture", "Critical"), (3.0, "Garden", "Warning"),
    (3.0, "groceries", "Warning"), (29.0, "Toys", "Normal"), (60.0, "Furniture", "Normal"),
])
def test_risk_bucket_thresholds(spark, cover, category, bucket):
    df = spark.createDataFrame([(cover, category)], "cover double, category string")
    t = threshold_columns(F.col("category"))
    got = df.select(risk_bucket(F.col("cover"), t["critical_below"], t["warning_below"],
                                t["normal_up_to"])).first()[0]
    assert got == bucket


def test_days_of_cover(spark):
    df = spark.createDataFrame([(35, 17.2), (50, 0.0), (0, 0.0), (10, -1.0)], "s long, m double")
    assert [r[0] for r in df.select(days_of_cover(F.col("s"), F.col("m"))).collect()] == \
        [2.03, math.inf, math.inf, math.inf]


def test_actions_and_quantities(spark):
    df = spark.createDataFrame([
        ("Critical", None, None, 120.0, 35), ("Warning", 1, None, 50.0, 80), ("Normal", 1, None, 2.5, 0),
        ("Overstock", 0, "decreasing", 3.5, 0), ("Overstock", None, None, 10.0, 10), ("Bogus", 0, None, 0.0, 0),
    ], "b string, promo int, trend string, f double, s long")
    got = df.select(recommended_action(F.col("b"), F.col("promo"), F.col("trend")),
                    reorder_quantity(F.col("f"), F.col("s"))).collect()
    assert [tuple(r) for r in got] == [
        ("Reorder urgently", 85), ("Pre-stock before promotion/holiday", 0), ("No action", 2),
        ("Reduce replenishment", 4), ("Review stock / consider markdown", 0), ("No action", 0)]


def test_buffered_plan_quantities(spark):
    risk = spark.createDataFrame([
        (1, "S1", "P1", "Warning", 120.0, 35), (2, "S1", "P2", "Critical", 150.0, 200),
        (3, "S2", "P1", "Overstock", 10.0, 500), (4, "S2", "P2", "Normal", 1.0, 1)],
        "ingest_seq long, store_id string, product_id string, risk_bucket string, "
        "forecast_7_day_demand double, inventory_level long")
    got = {r["ingest_seq"]: r for r in buffered_action_plan(risk).collect()}
    assert sorted(got) == [1, 2, 3]
    assert [got[i]["recommended_quantity"] for i in (1, 2, 3)] == [145, 25, 0]
    assert got[3]["recommended_action"] == "Review markdown" and got[1]["action_id"] == "S1_P1"


def test_recommendations_and_explanation(spark):
    from datetime import datetime
    risk = spark.createDataFrame([("S1", "P1", "Critical", 100.0, 20, 1.5, None)],
                                 "store_id string, product_id string, risk_bucket string, "
                                 "forecast_7_day_demand double, inventory_level long, "
                                 "inventory_cover_days double, holiday_or_promo_flag int")
    row = add_recommendations(risk, datetime(2024, 6, 30, 12, 0, 5)).first()
    assert row["action_id"] == "S1_P1_20240630120005"
    assert row["approval_required"] and row["approval_status"] == "pending"
    text = risk.select(explanation(F.col("product_id"), F.col("store_id"),
                                   F.col("forecast_7_day_demand"), F.lit(math.inf),
                                   F.col("risk_bucket"), F.lit("Reorder urgently"))).first()[0]
    for part in ("P1", "S1", "100.0", "unlimited", "Critical", "Reorder urgently"):
        assert part in text


def test_series_confined_forward_fill(spark):
    rows = [feed_row(1, "2024-01-01", product="P1", price=3.0), feed_row(2, "2024-01-01", product="P2", price=None),
            feed_row(3, "2024-01-02", product="P1", price=None)]
    got = {r["ingest_seq"]: r["price"] for r in
           clean_standard(feed(spark, rows), fill_within=["store_id", "product_id"]).collect()}
    assert got == {1: 3.0, 2: None, 3: 3.0}
    assert {r["ingest_seq"]: r["price"] for r in clean_standard(feed(spark, rows)).collect()}[2] == 3.0


def test_investigation_with_context(spark):
    from datetime import datetime
    from shelfwise.operators.investigation import investigate
    pairs = spark.createDataFrame([("S1", "P1", 80, 10.0, 5.0, "m", "Furniture", 1)],
                                  "store_id string, product_id string, current_inventory long, "
                                  "mean_sales double, forecast double, model_used string, "
                                  "category string, holiday_or_promo_flag int")
    plain = investigate(pairs, datetime(2024, 1, 1)).first()
    ctx = investigate(pairs, datetime(2024, 1, 1), use_context=True).first()
    assert (plain["risk_bucket"], plain["recommended_action"]) == ("Normal", "No action")
    assert (ctx["risk_bucket"], ctx["recommended_action"]) == ("Critical", "Pre-stock before promotion/holiday")


def test_features_of_cut_series_equal_those_of_whole_ones(spark):
    rows = [feed_row(i, f"2023-0{1 + i % 6}-{10 + i % 13}", product=f"P{i % 40 // 39}", units=i * 7 % 31, price=5.0 + i % 3)
            for i in range(400)]
    cleaned = clean_standard(feed(spark, rows))
    whole, cut = add_features(cleaned), add_features(cleaned, block_rows=30)
    assert sorted(map(tuple, cut.select(whole.columns).collect())) == sorted(map(tuple, whole.collect()))
