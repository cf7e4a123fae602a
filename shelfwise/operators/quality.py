"""Data-quality checks over the daily feed and the cleaned table.

Checks only report; nothing is blocked. Aggregates are written so each is one
partial-then-final aggregation; exact quartiles come from ``ranks``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import parse_day, strip_ws
from shelfwise.operators.cleaning import deal_lines, drop_repeated_lines
from shelfwise.operators.ranks import exact_quantiles
from shelfwise.session import new_run_dir, shared_root
from shelfwise.sources.schema import schema_of

KEY = ["store_id", "product_id"]
NEGATIVE_CHECK_COLUMNS = ["units_sold", "units_ordered", "inventory_level", "price",
                          "discount", "competitor_price"]

REPORT_SCHEMA = schema_of(
    "total_rows bigint, total_columns int, min_date date, max_date date, "
    "unique_stores bigint, unique_products bigint, missing_values map<string,bigint>, "
    "exact_duplicate_rows bigint, key_duplicate_rows bigint, "
    "negative_values map<string,bigint>, units_sold_lower double, units_sold_upper double, "
    "units_sold_outliers bigint, price_lower double, price_upper double, "
    "price_outliers bigint, series_checked bigint, series_with_gaps bigint, "
    "gap_sample array<string>")


def quartiles(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """Exact q1, median, q3 (linear interpolation) per column; None where it has no values or doesn't exist."""
    return {c: tuple(q) for c, q in exact_quantiles(df, columns, [0.25, 0.5, 0.75]).items()}


def iqr_fences(q1, q3, multiplier: float = 1.5):
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - multiplier * iqr, q3 + multiplier * iqr


def outlier_check(df: DataFrame, columns: list[str], multiplier: float = 1.5) -> DataFrame:
    """(column_name, lower, upper, outlier_count, note): the IQR fences of each column and the values beyond them.

    A column that the table lacks has no fences, 0 outliers and a note; one without values has no fences and 0 outliers.
    """
    columns = list(dict.fromkeys(columns))
    fences = {c: iqr_fences(q1, q3, multiplier) for c, (q1, _, q3) in quartiles(df, columns).items()}
    beyond = [F.count_if((F.col(c).cast("double") < lo) | (F.col(c).cast("double") > hi)).alias(c)
              for c, (lo, hi) in fences.items() if lo is not None]
    counts = df.agg(*beyond).first().asDict() if beyond else {}
    rows = [(c, *fences[c], counts.get(c, 0), None if c in df.columns else "column not found") for c in columns]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, lower double, upper double, outlier_count long, note string")


def surplus_rows(df: DataFrame, columns: list[str], key: str = "ingest_seq") -> DataFrame:
    """Rows beyond the first of each group of equal ``columns`` (NULLs equal), of which ``key`` is one.

    Equal rows have equal keys, so only rows whose key repeats are shuffled and
    compared whole. The repeated keys are stored first: Spark then knows their
    size, and broadcasts them if they are few.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "repeated_keys")
    df.groupBy(F.col(key).alias("_key")).count().filter("count > 1").select("_key").write.parquet(f"{folder}/keys")
    repeated = spark.read.parquet(f"{folder}/keys")
    rows = df.select(*columns).join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    return deal_lines(rows).groupBy(*columns).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("surplus"))


def date_gap_series(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Per series: days spanned minus distinct days, over rows with a date."""
    return (df.filter(F.col(date_col).isNotNull()).groupBy(*KEY)
            .agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"),
                 F.count_distinct(date_col).alias("days"))
            .withColumn("missing_days",
                        F.datediff("last", "first") + 1 - F.col("days")))


def quality_report(spark: SparkSession, cleaned: DataFrame, multiplier: float = 1.5,
                   json_path: str | None = None, materialize: bool = True) -> DataFrame:
    """One-row report: shape, missing, duplicates, negatives, IQR outliers, date gaps.

    The input is checkpointed once (unless it is already a stored table), and
    the report takes four aggregate passes over it: column statistics, the
    (store, product, date) key groups -- from which distinct stores and
    products, key duplicates and date gaps all follow --, repeated rows,
    and the outlier counts against the fences. Only scalars reach the driver;
    the row is assembled from them and optionally written as one JSON document.
    """
    if materialize:
        shared_root(spark)
        cleaned = cleaned.checkpoint(eager=True)
    cols = cleaned.columns
    base = cleaned.agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols],
        *[F.count_if(F.col(c) < 0).alias(f"neg_{c}") for c in NEGATIVE_CHECK_COLUMNS
          if c in cols],
    ).first()

    keys = cleaned.groupBy(*KEY, "date").agg(F.count(F.lit(1)).alias("n"))
    series = keys.groupBy(*KEY).agg(
        F.sum(F.col("n") - 1).alias("surplus"), F.count("date").alias("days"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count("date")).alias("missing_days")).persist()
    key_stats = series.agg(
        F.coalesce(F.sum("surplus"), F.lit(0)).alias("key_dup"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products")).first()
    gap_rows = series.filter(F.col("missing_days") > 0) \
        .select(F.concat_ws("|", *KEY).alias("k"))
    gap_stats = series.agg(F.count_if(F.col("days") > 0).alias("checked"),
                           F.count_if(F.col("missing_days") > 0).alias("with_gaps")).first()
    sample = [r[0] for r in gap_rows.orderBy("k").limit(5).collect()]
    series.unpersist()
    exact_dup = surplus_rows(cleaned, cols).first()["surplus"]

    fences = {c: iqr_fences(q1, q3, multiplier) for c, (q1, _, q3) in quartiles(cleaned, ["units_sold", "price"]).items()}
    out_counts = cleaned.agg(*[
        F.count_if((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))).alias(c)
        if lo is not None else F.lit(0).alias(c)
        for c, (lo, hi) in fences.items()]).first()

    row = (
        base["rows"], len(cols), base["min_date"], base["max_date"], key_stats["stores"],
        key_stats["products"], {c: base[f"null_{c}"] for c in cols if base[f"null_{c}"]},
        exact_dup, key_stats["key_dup"],
        {c: base[f"neg_{c}"] for c in NEGATIVE_CHECK_COLUMNS
         if c in cols and base[f"neg_{c}"]},
        fences["units_sold"][0], fences["units_sold"][1], out_counts["units_sold"],
        fences["price"][0], fences["price"][1], out_counts["price"],
        gap_stats["checked"], gap_stats["with_gaps"], sample,
    )
    report = spark.createDataFrame([row], REPORT_SCHEMA)
    if json_path:
        report.coalesce(1).write.mode("overwrite").json(json_path)
    return report


# ---------------------------------------------------------------- row checks

def invalid_date_count(raw: DataFrame) -> DataFrame:
    text = strip_ws("date")
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(parse_day("date").isNull()).alias("invalid_dates"),
        F.count_if(F.col("date").isNull() | (text == "")).alias("empty_dates"))


def duplicate_counts(raw: DataFrame) -> DataFrame:
    """Surplus lines by whole line and by (stripped ids, date text); corrected keys.

    The first grouping (by every column) collapses copies; the key-level
    grouping then works on distinct lines only.
    """
    lines = deal_lines(raw).groupBy(*raw.columns).count()
    per_key = lines.groupBy(strip_ws("store_id").alias("s"), strip_ws("product_id").alias("p"),
                            F.col("date").alias("d")).agg(
        F.sum("count").alias("n"), F.count(F.lit(1)).alias("distinct_lines"),
        F.count_distinct("ingest_seq").alias("seqs"))
    return per_key.agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.sum("distinct_lines")).cast("long").alias("exact_duplicate_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("key_duplicate_rows"),
        F.count_if(F.col("seqs") > 1).cast("long").alias("corrected_keys"))


SUSPECT_RULES = [
    ("non_positive_sales", "units_sold", lambda c: c <= 0),
    ("negative_stock", "inventory_level", lambda c: c < 0),
    ("negative_forecast", "dataset_demand_forecast", lambda c: c < 0),
    ("negative_price", "price", lambda c: c < 0),
]


def suspect_rows(raw: DataFrame) -> DataFrame:
    """One row per (distinct line, broken plausibility rule).

    Only lines that break a rule are searched for copies.
    """
    broken = reduce(Column.__or__, [test(F.col(col)) for _, col, test in SUSPECT_RULES])
    lines = drop_repeated_lines(deal_lines(raw.filter(broken)))
    found = F.array(*[
        F.when(test(F.col(col)), F.struct(F.lit(rule).alias("rule"),
                                          F.col(col).cast("double").alias("value")))
        for rule, col, test in SUSPECT_RULES])
    return lines.select("ingest_seq", F.explode(F.array_compact(found)).alias("r")) \
        .select("ingest_seq", "r.rule", "r.value")


def outlier_rows(raw: DataFrame, columns=("price", "units_sold", "dataset_demand_forecast"),
                 multiplier: float = 1.5) -> DataFrame:
    """Lines whose value lies strictly outside its column's IQR fences.

    Copies of a line count once. The result is taken from the lines beyond a fence
    alone, so the whole table is dealt out only once, for the quartiles.
    """
    qs = quartiles(drop_repeated_lines(deal_lines(raw)), list(columns))
    parts, outside = [], F.lit(False)
    for c in columns:
        lo, hi = iqr_fences(qs[c][0], qs[c][2], multiplier)
        if lo is None:
            continue
        beyond = (F.col(c) < lo) | (F.col(c) > hi)
        outside = outside | beyond
        parts.append(F.when(beyond, F.struct(
            F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
            F.lit(lo).alias("lower"), F.lit(hi).alias("upper"))))
    if not parts:
        return raw.select("ingest_seq", F.lit(None).cast("string").alias("column_name"),
                          *[F.lit(None).cast("double").alias(x) for x in ("value", "lower", "upper")]
                          ).limit(0)
    lines = drop_repeated_lines(deal_lines(raw.filter(outside)))
    return lines.select("ingest_seq", F.explode(F.array_compact(F.array(*parts))).alias("o")) \
        .select("ingest_seq", "o.*")


def gap_rows(cleaned: DataFrame) -> DataFrame:
    """Rows more than one day after the previous row of their series."""
    w = Window.partitionBy(*KEY).orderBy("date", "ingest_seq")
    df = cleaned.filter(F.col("date").isNotNull()).select(
        "ingest_seq", *KEY, "date", F.lag("date").over(w).alias("prev_date"))
    return df.withColumn("gap_days", F.datediff("date", "prev_date")) \
        .filter(F.col("gap_days") > 1)


def series_lengths(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("date").alias("distinct_days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def assortment_coverage(cleaned: DataFrame) -> DataFrame:
    pairs = cleaned.select(*KEY).distinct()
    stats = pairs.agg(F.count_distinct("store_id").alias("stores"),
                      F.count_distinct("product_id").alias("products"),
                      F.count(F.lit(1)).alias("seen_pairs"))
    expected = F.col("stores") * F.col("products")
    return stats.select(
        "stores", "products", expected.alias("expected_pairs"), "seen_pairs",
        (expected - F.col("seen_pairs")).alias("missing_pairs"),
        F.when(expected > 0, F.rint(F.col("seen_pairs") / expected * 10000) / 10000)
        .alias("coverage"))
