from datetime import date, timedelta

from shelfwise.operators import quality
from shelfwise.operators.quality import quality_report, surplus_rows
from shelfwise.sources.schema import CLEANED_DAILY

BASE = date(2024, 1, 1)


def five_rows(**change):
    """The clean five-day table of one series (invented), with one optional mutation."""
    sales = [10, 12, 9, 11, 13]
    stock = [100, 90, 81, 70, 57]
    rows = []
    for i in range(5):
        rows.append([i + 1, None, BASE + timedelta(days=i), "S001", "P001", "Groceries", "North",
                     stock[i], sales[i], 0, 10.0, 9.99, 0.0, "Sunny", 0, 10.5, "Winter"])
    names = CLEANED_DAILY.fieldNames()
    for key, value in change.items():
        if key == "repeat_first":
            rows.append(list(rows[0]))
        elif key == "drop_third":
            rows.pop(2)
        else:
            rows[0][names.index(key)] = value
    return [tuple(r) for r in rows]


def report(spark, rows):
    return quality_report(spark, spark.createDataFrame(rows, CLEANED_DAILY)).first()


def test_clean_table_has_no_findings(spark):
    r = report(spark, five_rows(received_at=None))
    assert (r["total_rows"], r["total_columns"], r["unique_stores"], r["unique_products"]) == (5, 17, 1, 1)
    assert r["missing_values"] == {"received_at": 5}
    assert r["exact_duplicate_rows"] == 0 and r["key_duplicate_rows"] == 0
    assert r["negative_values"] == {} and r["series_with_gaps"] == 0 and r["series_checked"] == 1
    assert (r["min_date"], r["max_date"]) == (BASE, BASE + timedelta(days=4))


def test_single_mutations(spark):
    assert report(spark, five_rows(price=None))["missing_values"]["price"] == 1
    assert report(spark, five_rows(repeat_first=True))["key_duplicate_rows"] == 1
    assert report(spark, five_rows(units_sold=-5))["negative_values"] == {"units_sold": 1}
    spike = report(spark, five_rows(units_sold=5000))
    assert spike["units_sold_outliers"] == 1
    assert (spike["units_sold_lower"], spike["units_sold_upper"]) == (8.0, 16.0)
    gaps = report(spark, five_rows(drop_third=True))
    assert gaps["series_with_gaps"] == 1 and gaps["gap_sample"] == ["S001|P001"]


def test_only_lines_with_a_repeated_number_are_compared_whole(spark, monkeypatch):
    dealt = []
    deal = quality.deal_lines
    monkeypatch.setattr(quality, "deal_lines", lambda df: dealt.append(df.count()) or deal(df))
    # Number 1 has two equal lines and another one, and so has NULL; 2 to 4 have one line each.
    rows = [(n, text) for n in (1, None) for text in ("a", "a", None)] + [(n, "a") for n in (2, 3, 4)]
    df = spark.createDataFrame(rows, "ingest_seq long, text string")
    assert surplus_rows(df, df.columns).first()["surplus"] == 2
    assert dealt == [6]
