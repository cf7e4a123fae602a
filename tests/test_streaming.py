import os
import shutil

from pyspark.sql import functions as F

from shelfwise.operators.upsert import correction_lines, latest_line_per_key
from shelfwise.sources.tables import read_stage
from shelfwise.streaming import feed_streams as fs
from tests.helpers import feed, feed_row


def _write_batches(spark, folder, batches):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        feed(spark, rows).coalesce(1).write.parquet(f"{folder}/batch_{i}")


def _lines():
    # Invented feed lines: copies across batches, a correction, a late line,
    # a stock-out, a bad date and a padded id.
    return [
        [feed_row(1, "2024-01-01", units=5, stock=3, received=_t(1, 2)),
         feed_row(2, "2024-01-01", product="P2", units=1, received=_t(1, 2))],
        [feed_row(2, "2024-01-01", product="P2", units=1, received=_t(1, 2)),
         feed_row(3, "2024-01-01", units=8, stock=9, received=_t(1, 3)),
         feed_row(4, "2024-01-02", store=" S00001", units=2, received=_t(1, 10)),
         feed_row(5, "bad", units=4)],
        [feed_row(6, "2023-12-31", units=9, stock=1, received=_t(1, 2)),
         feed_row(1, "2024-01-01", units=5, stock=3, received=_t(1, 2))],
    ]


def _t(month, day):
    from datetime import datetime
    return datetime(2024, month, day, 6, 0, 0)


def _run(spark, out, start):
    src = f"{out}/src"
    batches = _lines()
    _write_batches(spark, src + "_all", batches)
    os.makedirs(src)
    shutil.copytree(f"{src}_all/batch_0", f"{src}/batch_0")
    start(fs.read_feed_stream(spark, src + "/*", files_per_batch=1)).awaitTermination()
    for i in (1, 2):
        shutil.copytree(f"{src}_all/batch_{i}", f"{src}/batch_{i}")
    start(fs.read_feed_stream(spark, src + "/*", files_per_batch=1)).awaitTermination()
    start(fs.read_feed_stream(spark, src + "/*", files_per_batch=1)).awaitTermination()
    return batches


def test_clean_and_alert_streams_survive_restart(spark, out_dir):
    _run(spark, out_dir, lambda f: fs.clean_feed_stream(spark, f, f"{out_dir}/clean", f"{out_dir}/ck1"))
    got = sorted(r["ingest_seq"] for r in spark.read.parquet(f"{out_dir}/clean").collect())
    assert got == [1, 2, 3, 4, 6]
    out2 = out_dir + "/b"
    _run(spark, out2, lambda f: fs.stockout_alert_stream(spark, f, f"{out2}/alerts", f"{out2}/ck"))
    alerts = {r["ingest_seq"]: r["shortfall"] for r in spark.read.parquet(f"{out2}/alerts").collect()}
    assert alerts == {1: 2, 6: 8}


def test_revenue_and_snapshot_streams(spark, out_dir):
    batches = _run(spark, out_dir, lambda f: fs.daily_revenue_stream(
        spark, f, f"{out_dir}/lines", f"{out_dir}/rev", f"{out_dir}/ck"))
    rev = {(r["store_id"], r["date"].isoformat()): (r["units"], r["revenue"])
           for r in fs.read_revenue(spark, f"{out_dir}/rev").collect()}
    # Line 3 corrects line 1; line 4 arrived 8 days late and is not accepted.
    assert rev == {("S00001", "2024-01-01"): (9, 9 * 9.99), ("S00001", "2023-12-31"): (9, 9 * 9.99)}
    out2 = out_dir + "/snap"
    _run(spark, out2, lambda f: fs.latest_snapshot_stream(
        spark, f, f"{out2}/snap", f"{out2}/ck", buckets=4))
    snap = {(r["store_id"], r["product_id"]): r["ingest_seq"]
            for r in fs.read_snapshot(spark, f"{out2}/snap").collect()}
    assert snap == {("S00001", "P000001"): 4, ("S00001", "P2"): 2}
    # The batch result of the same rule agrees with the stream.
    raw = feed(spark, [r for b in batches for r in b])
    batch = latest_line_per_key(correction_lines(raw))
    assert batch.filter(F.col("date") == "2024-01-01").count() == 2


def test_streams_start_over_an_interrupted_first_write(spark, out_dir):
    for sink in ("clean", "alerts", "lines", "rev", "snap"):
        os.makedirs(f"{out_dir}/{sink}/_temporary/0")
    _write_batches(spark, f"{out_dir}/src", _lines())

    def run(start, *paths):
        start(spark, fs.read_feed_stream(spark, f"{out_dir}/src/*", files_per_batch=1),
              *[f"{out_dir}/{p}" for p in paths]).awaitTermination()

    run(fs.clean_feed_stream, "clean", "ck1")
    run(fs.stockout_alert_stream, "alerts", "ck2")
    run(fs.daily_revenue_stream, "lines", "rev", "ck3")
    run(fs.latest_snapshot_stream, "snap", "ck4")
    assert read_stage(spark, f"{out_dir}/clean", fs.CLEAN_LINES).count() == 5
    assert read_stage(spark, f"{out_dir}/alerts", fs.ALERTS).count() == 2
    assert sorted(r["units"] for r in fs.read_revenue(spark, f"{out_dir}/rev").collect()) == [9, 9]
    assert fs.read_snapshot(spark, f"{out_dir}/snap").count() == 2


def test_long_batches_are_dealt_to_more_tasks(spark, out_dir, monkeypatch):
    monkeypatch.setattr(fs, "ROWS_PER_TASK", 50)
    lines = spark.range(300, numPartitions=1).selectExpr("id as ingest_seq", "concat('s', id) as store_id")
    fs.append_new_lines(spark, lines.unionByName(lines), f"{out_dir}/sink")
    sink = spark.read.parquet(f"{out_dir}/sink")
    assert sorted(r.ingest_seq for r in sink.collect()) == list(range(300))
    assert len(sink.inputFiles()) > 6


def test_days_of_revenue_are_written_by_several_tasks(spark, out_dir):
    days = [f"2024-01-{d:02d}" for d in range(1, 21)]
    _write_batches(spark, f"{out_dir}/src", [[feed_row(i, d, received=_t(1, 1)) for i, d in enumerate(days)]])
    fs.daily_revenue_stream(spark, fs.read_feed_stream(spark, f"{out_dir}/src/*"), f"{out_dir}/lines",
                            f"{out_dir}/rev", f"{out_dir}/ck").awaitTermination()
    files = [f for _, _, names in os.walk(f"{out_dir}/rev") for f in names if f.startswith("part-")]
    assert len(files) == len(days)
    assert len({f.split("-")[1] for f in files}) > 1
