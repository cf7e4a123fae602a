"""Exact quantiles, versioned tables and figures that follow corrections."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.published import latest
from shelfwise.operators.quality import outlier_check
from shelfwise.operators.ranks import exact_quantiles
from shelfwise.plans.published import lines_by_month, take_sales_delivery
from shelfwise.sources.schema import schema_of
from shelfwise.sources.versions import VersionConflict, publish_version, read_version, versions
from tests.helpers import feed, feed_row


def test_exact_quantiles_match_numpy(spark):
    values = [None if i % 11 == 0 else round(random.Random(i).gauss(0, 50), 1) for i in range(700)]
    rows = [(v, 3 if i % 3 else 1000 - i, None) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "a double, b int, empty double").repartition(5)
    at = [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]
    found = exact_quantiles(table, ["a", "b", "empty", "absent"], at)
    assert found["a"] == pytest.approx(np.quantile([v for v in values if v is not None], at))
    assert found["b"] == pytest.approx(np.quantile([r[1] for r in rows], at))
    assert found["empty"] == found["absent"] == [None] * 6
    assert exact_quantiles(table.where("false"), ["a"], [0.5]) == {"a": [None]}


def test_outlier_check_notes_absent_columns(spark):
    table = spark.createDataFrame([(float(x), None) for x in [1, 2, 3, 4, 100]], "x double, none double")
    rows = [tuple(r) for r in outlier_check(table, ["x", "gone", "none", "x"]).collect()]
    assert rows == [("x", -1.0, 7.0, 1, None), ("gone", None, None, 0, "column not found"), ("none", None, None, 0, None)]


def test_versions_stay_readable_and_conflicts_are_noticed(spark, out_dir):
    schema, path = schema_of("k string, v int"), f"{out_dir}/table"
    put = lambda rows, base: publish_version(spark, path, spark.createDataFrame(rows, schema), F.col("k"), base)
    read = lambda n: sorted(tuple(r) for r in read_version(spark, path, schema, n).collect())
    assert read(None) == [] and versions(spark, path) == []
    first = put([("a", 1), ("b", 2)], None)
    second = put([("b", 3), ("c", 4)], first)
    with pytest.raises(VersionConflict):
        put([("a", 9)], first)
    assert versions(spark, path) == [first, second]
    assert read(first) == [("a", 1), ("b", 2)] and read(second) == [("a", 1), ("b", 3), ("c", 4)]


def test_figures_take_back_what_a_corrected_line_had_added(spark, out_dir):
    one = feed(spark, [feed_row(1, "2024-01-31", units=5, price=2.0), feed_row(2, "2024-02-01", units=7, price=None, promo=1)])
    two = feed(spark, [feed_row(3, "2024-01-31", units=1, price=4.0), feed_row(4, "2024-02-01", units=2, promo=0, price=1.0)])
    def figures(delivery):
        return {(r.level, r.value): tuple(r)[2:] for r in take_sales_delivery(spark, delivery, out_dir).collect()}
    before = figures(one)
    assert before["total", "ALL"] == before["week", "2024-01-29"] == (2, 12, 10.0, 2.0)
    assert before["promotion", "Promotion"] == (1, 7, 0.0, None)
    after = figures(two)
    assert after["total", "ALL"] == (2, 3, 6.0, 2.5) and ("promotion", "Promotion") not in after
    assert figures(one) == figures(two) == after
    assert figures(one.where("false")) == after
    assert latest(spark, f"{out_dir}/daily") == 4


def test_a_version_reads_only_the_lines_of_its_month(spark):
    days = "date'2024-01-01', date'2024-02-01', date'2024-02-01', cast(null as date)"
    lines = spark.sql(f"select posexplode(array({days})) as (line, received_month)")
    stored = lines_by_month(spark, lines)
    assert sorted(map(str, stored.collect())) == sorted(map(str, lines.collect()))
    february = stored.where("received_month = date'2024-02-01'")
    assert sorted(r["line"] for r in february.collect()) == [1, 2]
    assert {f.split("/")[-2] for f, in february.select("_metadata.file_path").collect()} == {"received_month=2024-02-01"}
    assert "PartitionFilters: [isnotnull(received_month" in february._jdf.queryExecution().executedPlan().toString()
