"""Job-level behaviour on the sf0.001 tables: stages, reruns, round trips, traces."""

import json
import math
from datetime import datetime

import pytest
from shelfwise.functions import strip_ws

from shelfwise.operators.investigation import comparable_trace, investigate
from shelfwise.operators.ledger import read_ledger
from shelfwise.plans import approvals, replenishment
from shelfwise.sources.tables import read_input, write_stage


def test_daily_run_writes_stages_and_reruns_identically(spark, data_dir, out_dir):
    first = sorted(tuple(r) for r in replenishment.daily_replenishment_run(
        spark, data_dir, out_dir=out_dir).collect())
    for stage in ("cleaned", "features", "forecast", "risk", "actions", "quality_report"):
        assert spark.read.format("json" if stage == "quality_report" else "parquet") \
            .load(f"{out_dir}/{stage}").count() > 0
    again = sorted(tuple(r) for r in replenishment.daily_replenishment_run(
        spark, data_dir, out_dir=out_dir).collect())
    assert first == again
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_record_approvals_rerun_appends_nothing(spark, data_dir, out_dir):
    ledger = f"{out_dir}/ledger"
    write_stage(read_input(spark, data_dir, "approval_ledger"), ledger)
    once = approvals.record_approvals(spark, data_dir, ledger).count()
    twice = approvals.record_approvals(spark, data_dir, ledger).count()
    assert once == twice >= read_input(spark, data_dir, "approval_ledger").count()
    assert read_ledger(spark, f"{out_dir}/missing").count() == 0


def test_investigate_keys_handles_unknown_pairs(spark, data_dir):
    rows = replenishment.investigate_keys(spark, data_dir).collect()
    keys = read_input(spark, data_dir, "forecast_runs").select(
        strip_ws("store_id"), strip_ws("product_id")).distinct().count()
    assert len(rows) == keys
    for r in rows:
        if not r["has_history"]:
            assert r["current_inventory"] == 0 and r["avg_daily_sales"] == 0
            assert math.isinf(r["inventory_cover_days"]) and r["risk_bucket"] == "Overstock"
        assert r["approval_status"] == "pending"
        assert r["product_id"] in r["summary"] and r["recommended_action"] in r["summary"]


def test_flagship_and_trace_agree(spark, data_dir, out_dir):
    top = replenishment.investigate_top_risks(spark, data_dir, trace_dir=f"{out_dir}/trace").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    covers = [r["inventory_cover_days"] for r in top]
    trace = spark.read.parquet(f"{out_dir}/trace").collect()
    assert len(trace) == 1 + 7 * len(top)
    by_key = {}
    for t in trace:
        by_key.setdefault((t["store_id"], t["product_id"]), []).append(t)
    for r in top:
        steps = sorted(by_key[(r["store_id"], r["product_id"])], key=lambda t: t["step_no"])
        assert [t["step_no"] for t in steps] == list(range(1, 8))
        out = json.loads(steps[3]["output"])
        assert out["risk_bucket"] == r["risk_bucket"]
        assert json.loads(steps[5]["output"])["summary"] == r["summary"]
    assert all(c >= 0 for c in covers)


def test_comparable_trace_has_one_fixed_text(spark):
    top = spark.createDataFrame([(1, 'S"1', "Pé/1", 0, 0.0, 2.675, None)], "rank int, store_id string, product_id string, "
                                "current_inventory long, mean_sales double, forecast double, model_used string")
    trace = comparable_trace(investigate(top, datetime(2024, 1, 1)), datetime(2024, 1, 1), 5).orderBy("step_no").collect()
    assert (trace[0]["input"], trace[0]["output"]) == ('{"n":5}', '{"found":1,"products":["Pé/1"]}')
    assert trace[2]["input"] == '{"store_id":"S\\"1","product_id":"Pé/1"}'
    assert trace[2]["output"] == '{"forecast_7_day_demand":2.68,"model_used":null}'
    assert trace[3]["output"] == '{"inventory_cover_days":"Infinity"}'
    assert trace[6]["output"].startswith('{"summary":"Pé/1 in S\\"1: forecast 2.68, cover Infinity days, Overstock, ')
    assert trace[7]["output"] == '{"approval_status":"pending","requested_at":"2024-01-01T00:00:00"}'


def test_score_risk_writes_the_counts_of_missing_forecasts(spark, data_dir, out_dir):
    from shelfwise.plans.replenishment import score_risk, unmatched_forecast_count

    score_risk(spark, data_dir, out_dir)
    assert spark.read.parquet(f"{out_dir}/unmatched").collect() == unmatched_forecast_count(spark, data_dir).collect()
