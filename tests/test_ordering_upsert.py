import os
import random
from datetime import datetime

from pyspark.sql import functions as F

from shelfwise.operators.ordering import global_position
from shelfwise.operators.upsert import correction_lines, merge_batch, read_daily
from tests.helpers import feed, feed_row


def test_global_position_matches_sorted_order(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1.0, 2.5, float("inf")]), rng.randint(0, 5), i) for i in range(300)]
    df = spark.createDataFrame(rows, "a double, b int, c int").repartition(6)
    got = {r["c"]: r["pos"] for r in global_position(df, ["a", "b", "c"], "pos", partitions=5).collect()}

    def key(r):
        return (r[0] is not None, r[0] if r[0] is not None else 0, r[1], r[2])
    expected = {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert got == expected


def _corrections(spark):
    # Invented feed lines: a correction re-sent later, a copy, an invalid date and an empty id.
    return feed(spark, [
        feed_row(1, "2024-01-01", units=5), feed_row(2, "2024-01-02", units=6),
        feed_row(3, " 2024-01-01", store="S00001 ", units=7),
        feed_row(3, " 2024-01-01", store="S00001 ", units=7),
        feed_row(4, "2024-02-01", product="P2", units=1), feed_row(5, "2024-02-31", units=9),
        feed_row(6, "2024-01-02", store="  ", units=3), feed_row(7, "2024-02-01", product="P2", units=2),
    ])


def test_upsert_batches_equal_one_merge_and_rerun_is_noop(spark, out_dir):
    lines = correction_lines(_corrections(spark))
    merge_batch(spark, lines, f"{out_dir}/once", f"{out_dir}/s0")
    once = sorted(tuple(r) for r in read_daily(spark, f"{out_dir}/once").collect())
    assert [(r[2].isoformat(), r[3], r[6]) for r in once] == [
        ("2024-01-01", 3, 7), ("2024-01-02", 2, 6), ("2024-02-01", 7, 2)]
    for i, (lo, hi) in enumerate([(1, 2), (3, 4), (5, 8)]):
        part = lines.filter(F.col("ingest_seq").between(lo, hi))
        merge_batch(spark, part, f"{out_dir}/steps", f"{out_dir}/s{i + 1}")
    merge_batch(spark, lines.filter(F.col("ingest_seq").between(5, 8)), f"{out_dir}/steps", f"{out_dir}/s9")
    steps = sorted(tuple(r) for r in read_daily(spark, f"{out_dir}/steps").collect())
    assert steps == once
    assert isinstance(once[0][4], datetime)


def test_one_correction_rewrites_only_its_day_and_an_interrupted_merge_repeats(spark, out_dir):
    table = f"{out_dir}/daily"
    lines = correction_lines(_corrections(spark))
    merge_batch(spark, lines, table, f"{out_dir}/s0")
    before = {d: sorted(os.listdir(f"{table}/{d}")) for d in os.listdir(table) if d.startswith("date=")}
    fix = correction_lines(feed(spark, [feed_row(9, "2024-01-02", units=60)]))
    merge_batch(spark, fix, table, f"{out_dir}/s1")
    after = {d: sorted(os.listdir(f"{table}/{d}")) for d in os.listdir(table) if d.startswith("date=")}
    assert [d for d in sorted(after) if after[d] != before[d]] == ["date=2024-01-02"]
    merged = sorted(tuple(r) for r in read_daily(spark, table).collect())
    # The merge stopped after it had dropped the old day: its staged rows bring the day back.
    os.rename(f"{table}/date=2024-01-02", f"{out_dir}/lost")
    merge_batch(spark, fix, table, f"{out_dir}/s1")
    assert sorted(tuple(r) for r in read_daily(spark, table).collect()) == merged
