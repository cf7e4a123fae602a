import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import clean_encoded, clean_standard, deal_lines, forward_fill
from tests.helpers import feed, feed_row


def brute_fill(rows, columns):
    last = {c: None for c in columns}
    out = []
    for r in sorted(rows, key=lambda r: r["seq"]):
        filled = dict(r)
        for c in columns:
            if r[c] is None:
                filled[c] = last[c]
            else:
                last[c] = r[c]
        out.append(filled)
    return out


@pytest.mark.parametrize("rows_per_range", [1, 3, 1000])
def test_forward_fill_matches_sequential_fill(spark, rows_per_range):
    rng = random.Random(7)
    rows = [{"seq": s, "a": rng.choice([None, None, s]), "b": rng.choice([None, "x", "y"])}
            for s in rng.sample(range(1, 500), 120)]
    df = spark.createDataFrame(rows, "seq long, a long, b string").repartition(5)
    got = forward_fill(df, "seq", ["a", "b"], rows_per_range=rows_per_range)
    expected = brute_fill(rows, ["a", "b"])
    assert sorted(tuple(r) for r in got.select("seq", "a", "b").collect()) == \
        sorted((r["seq"], r["a"], r["b"]) for r in expected)


def test_repeated_lines_are_dropped_within_one_range_a_task(spark, capsys):
    rows = [(s, s if s % 3 else None) for s in range(40)]
    df = spark.createDataFrame(rows * 3, "seq long, a long")
    filled = forward_fill(df, "seq", cuts=[9.0, 19.0, 29.0], drop_repeated=True)
    assert sorted(filled.collect()) == [(s, a if a is not None else s - 1 if s else None) for s, a in rows]
    # Rows are dealt by range once; neither the search for copies nor the fill moves them again.
    filled.explain()
    moves = [line for line in capsys.readouterr().out.split("BroadcastExchange")[0].splitlines() if "Exchange" in line]
    assert len(moves) == 1 and "REPARTITION_BY_NUM" in moves[0]


def test_forward_fill_keeps_leading_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 5), (4, None)], "seq long, a long")
    got = dict(forward_fill(df, "seq", ["a"], rows_per_range=1).collect())
    assert got == {1: None, 2: None, 3: 5, 4: 5}


def _dirty_feed(spark):
    # Invented feed lines: a padded id, a repeated line, a negative sale, a
    # missing price filled from the previous line of another series, a bad date.
    rows = [
        feed_row(1, "2024-01-01", store=" S00001\t", units=10, price=9.5),
        feed_row(2, "2024-01-01", product="P000002", units=5, price=None),
        feed_row(2, "2024-01-01", product="P000002", units=5, price=None),
        feed_row(3, "2024-01-02", units=-1),
        feed_row(4, "31/12/2023", units=7, category=None),
        feed_row(5, None, units=None),
        feed_row(6, "2024-01-03", units=3, stock=None),
        feed_row(7, "2024-02-30", units=4, price=8.0),
    ]
    return feed(spark, rows)


def test_clean_standard_rules(spark):
    got = {r["ingest_seq"]: r for r in clean_standard(_dirty_feed(spark)).collect()}
    assert sorted(got) == [1, 2, 4, 7]
    assert got[1]["store_id"] == "S00001"
    assert got[2]["price"] == 9.5            # filled from line 1, another series
    assert got[4]["date"] == date(2024, 1, 1)  # bad date filled from line 2
    assert got[4]["category"] == "Groceries"
    assert got[7]["date"] == date(2024, 1, 1)


def test_clean_standard_ignores_partitioning(spark):
    raw = _dirty_feed(spark)
    a = sorted(tuple(r) for r in clean_standard(raw).collect())
    b = sorted(tuple(r) for r in clean_standard(raw.repartition(7)).collect())
    assert a == b


def test_clean_encoded_codes_and_logs(spark):
    raw = feed(spark, [feed_row(1, "2024-01-01", store="S2", category="b", forecast=-3.0, units=0),
                       feed_row(2, "bad", store=" S1", category=None, forecast=None, units=-4),
                       feed_row(2, "bad", store=" S1", category=None, forecast=None, units=-4),
                       feed_row(3, "2024-01-02", store="S1", category="a", forecast=2.0, units=3)])
    enc, dictionary = clean_encoded(raw)
    rows = sorted(enc.collect(), key=lambda r: (r["ingest_seq"]))
    assert len(rows) == 4
    # " S1" < "S1" < "S2" in code-point order; padded ids get their own code.
    assert [r["store_id_encoded"] for r in rows] == [2, 0, 0, 1]
    assert [r["category_encoded"] for r in rows] == [1, -1, -1, 0]
    assert rows[0]["dataset_demand_forecast"] == 0.0 and rows[1]["dataset_demand_forecast"] is None
    assert rows[0]["units_sold_log"] == 0.0 and rows[1]["units_sold_log"] is None
    assert rows[1]["date"] is None
    assert dictionary.filter(F.col("column_name") == "store_id").count() == 3


def test_one_far_off_line_number_leaves_ranges_even(spark):
    from shelfwise.operators.cleaning import order_cuts

    df = spark.range(1000).selectExpr("id as seq", "if(id % 10 = 0, id, null) as a") \
        .unionAll(spark.createDataFrame([(10**12, None)], "seq long, a long"))
    cuts = order_cuts(df, "seq", rows_per_range=125)
    sizes = [sum(lo <= s < hi for s in range(1000)) for lo, hi in zip([-1, *cuts], [*cuts, 10**13])]
    assert len(cuts) >= 7 and max(sizes) <= 2 * 1000 / len(sizes)
    got = dict(forward_fill(df, "seq", ["a"], cuts=cuts).collect())
    assert got == {s: s // 10 * 10 for s in range(1000)} | {10**12: 990}


def test_existing_code_columns_are_kept(spark):
    from shelfwise.operators.cleaning import label_encode

    df = spark.createDataFrame([("b", 7, "x"), ("a", 8, None)], "category string, category_encoded int, region string")
    coded, _ = label_encode(df, ["category", "region"])
    assert sorted(tuple(r) for r in coded.select("category", "category_encoded", "region_encoded").collect()) == [
        ("a", 8, -1), ("b", 7, 0)]


def test_lines_are_dealt_to_bounded_tasks_where_copies_meet(spark):
    once = spark.range(0, 4000, 1, 1).selectExpr("id AS ingest_seq", "nullif(id % 7, 3) AS units")
    dealt = deal_lines(once.unionAll(once), rows_per_task=500).withColumn("task", F.spark_partition_id())
    assert dealt.groupBy("task").count().agg(F.max("count")).first()[0] < 1000
    assert dealt.groupBy("ingest_seq").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0
