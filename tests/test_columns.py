from datetime import date

from pyspark.sql import functions as F

from shelfwise.functions import half_even, parse_day, strip_ws


def test_half_even_rounds_ties_to_even(spark):
    df = spark.createDataFrame([(0.625,), (2.5,), (3.5,), (-2.5,), (1.005,), (None,)], "x double")
    got = [r[0] for r in df.select(half_even("x", 2).alias("a")).collect()]
    assert got[:2] == [0.62, 2.5]
    ints = [r[0] for r in df.select(half_even("x", 0)).collect()]
    assert ints[1:4] == [2.0, 4.0, -2.0]
    assert ints[5] is None


def test_strip_removes_unicode_white_space_and_keeps_case(spark):
    df = spark.createDataFrame([(" S001\t",), (" p01 ",), ("A B",), (None,), ("   ",)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["S001", "p01", "A B", None, ""]


def test_parse_day_is_strict(spark):
    texts = [" 2023-05-07", "2023-02-30", "2023-1-05", "31/12/2022", "", None, "2024-02-29\t",
             "unknown", "2023-05-07x"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_day(F.col("d"))).collect()]
    assert got == [date(2023, 5, 7), None, None, None, None, None, date(2024, 2, 29), None, None]


def test_white_space_of_any_kind_is_stripped_around_any_text(spark):
    # Made-up texts: each core between each pair of edges.
    cores = ["S1", "a b", "\u00e9", "x\ny", "2024-01-01", "2023-02-30", "2024-1-1"]
    edges = ["", " ", "\n", "\r\n", "\u00a0", "\u2003\t"]
    df = spark.createDataFrame([(a + c + b, c) for c in cores for a in edges for b in edges], "s string, core string")
    assert df.where(strip_ws("s") != F.col("core")).count() == 0
    days = df.select("core", parse_day("s").alias("day")).distinct().collect()
    assert {r["core"]: r["day"] for r in days} == dict.fromkeys(cores) | {"2024-01-01": date(2024, 1, 1)}
    assert len(days) == len(cores)
