import os
from datetime import datetime

import pytest

from shelfwise.operators.cleaning import clean_standard
from shelfwise.sources.tables import RAW_HEADERS, read_raw_csv, write_raw_csv
from tests.helpers import feed, feed_row


def test_raw_csv_round_trip(spark, out_dir):
    rows = [feed_row(1, " 2024-01-01", store=" S1\t", category=None),
            feed_row(2, "", product="P2 ", price=None, received=datetime(2024, 1, 2, 3, 4, 5))]
    raw = feed(spark, rows)
    write_raw_csv(raw, f"{out_dir}/csv")
    header = spark.read.text(f"{out_dir}/csv").first()[0]
    assert all(h in header for h in RAW_HEADERS)
    back = read_raw_csv(spark, f"{out_dir}/csv")
    assert back.dtypes == raw.dtypes
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in raw.collect())
    with pytest.raises(FileNotFoundError):
        read_raw_csv(spark, f"{out_dir}/absent")


def test_raw_export_without_line_numbers_is_numbered_in_file_order(spark, out_dir):
    rows = [feed_row(i, f"2024-01-{i:02d}", units=i) for i in range(1, 21)]
    export = feed(spark, rows).drop("ingest_seq", "received_at")
    write_raw_csv(export.coalesce(1), f"{out_dir}/csv")
    back = read_raw_csv(spark, f"{out_dir}/csv")
    assert back.columns == feed(spark, rows).columns
    assert sorted((r["ingest_seq"], r["units_sold"]) for r in back.collect()) == [(i, i) for i in range(1, 21)]
    assert clean_standard(back).count() == 20
    with pytest.raises(ValueError, match="price"):
        write_raw_csv(export.drop("price"), f"{out_dir}/short")
        read_raw_csv(spark, f"{out_dir}/short")


def test_csv_stage_gives_back_text_exactly(spark, out_dir):
    from shelfwise.sources.schema import schema_of
    from shelfwise.sources.tables import read_stage, write_stage

    rows = [(1, "Electronics "), (2, 'two\nlines, "quoted"'), (3, ""), (4, None), (5, "back\\slash"), (6, " \t")]
    schema = schema_of("id bigint, text string")
    write_stage(spark.createDataFrame(rows, schema), f"{out_dir}/stage", "csv")
    back = read_stage(spark, f"{out_dir}/stage", schema, "csv")
    assert sorted(tuple(r) for r in back.collect()) == rows
