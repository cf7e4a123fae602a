"""Reading and writing tables: input feeds, stage tables, reports.

Inputs are Parquet files named after the table in one folder. Stage tables are
written whole (overwrite) as Parquet or as headered CSV and read back with the
declared schema, so types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.ordering import global_position
from shelfwise.sources.schema import INPUT_SCHEMAS, conform, require_columns


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from folder ``root`` with its declared schema.

    The file's own schema is checked first, so an absent required column
    fails with a ValueError instead of silently reading as NULL.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = INPUT_SCHEMAS.get(name)
    return conform(df, schema, name) if schema is not None else df


# CSV stages give back text exactly: white space, quotes, line breaks and empty texts.
_CSV_STAGE = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"',
              "nullValue": "\\N", "dateFormat": "yyyy-MM-dd",
              "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def write_stage(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write a stage table, replacing any earlier one at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(quoteAll=True, emptyValue="", **_CSV_STAGE).csv(path)
    else:
        writer.format(fmt).save(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", missing_ok: bool = False) -> DataFrame:
    """Read a stage table with its declared schema.

    With ``missing_ok`` an absent stage gives zero rows of that schema;
    otherwise an absent stage raises FileNotFoundError naming the path.
    """
    if not _exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"stage table not found: {path}")
    if fmt == "csv":
        df = (spark.read.schema(schema).options(multiLine=True, enforceSchema=False, emptyValue="", **_CSV_STAGE)
              .csv(path))
    else:
        df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(schema.fieldNames())


def write_json_report(df: DataFrame, path: str) -> None:
    """Write a (one-row) report as a single JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)


# Column headers of the raw feed export and the canonical names they map to,
# in the export's order.
RAW_HEADERS = {
    "Date": "date",
    "Store ID": "store_id",
    "Product ID": "product_id",
    "Category": "category",
    "Region": "region",
    "Inventory Level": "inventory_level",
    "Units Sold": "units_sold",
    "Units Ordered": "units_ordered",
    "Demand Forecast": "dataset_demand_forecast",
    "Price": "price",
    "Discount": "discount",
    "Weather Condition": "weather_condition",
    "Holiday/Promotion": "holiday_or_promo_flag",
    "Competitor Pricing": "competitor_price",
    "Seasonality": "seasonality",
}

# Export text options: white space kept, NULL written as \N so that it stays
# distinct from an empty text value.
_CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
             "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]", "nullValue": "\\N"}


def canonical_names(df: DataFrame) -> DataFrame:
    """Rename the raw export headers to canonical names; other columns pass through."""
    return df.withColumnsRenamed({k: v for k, v in RAW_HEADERS.items() if k in df.columns})


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered raw CSV export of the feed, renamed and typed.

    Every field is read as text (white space kept) and cast to the feed's
    declared type; a value that does not parse becomes NULL. An export without
    line numbers gets them from the order of its lines (files by path), and one
    without receipt times gets NULL there. An absent path raises
    FileNotFoundError.
    """
    if not _exists(spark, path):
        raise FileNotFoundError(f"raw feed not found: {path}")
    df = canonical_names(spark.read.options(header=True, inferSchema=False, **_CSV_TEXT).csv(path))
    require_columns(df, RAW_HEADERS.values(), "raw feed")
    if "received_at" not in df.columns:
        df = df.withColumn("received_at", F.lit(None).cast("string"))
    if "ingest_seq" not in df.columns:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_line"))
        df = global_position(df, ["_file", "_block", "_line"], "ingest_seq")
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in INPUT_SCHEMAS["store_daily"]])


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write the feed as a headered CSV export with the raw headers."""
    raw_names = {v: k for k, v in RAW_HEADERS.items()}
    df.withColumnsRenamed({c: raw_names[c] for c in df.columns if c in raw_names}) \
        .write.mode("overwrite").options(header=True, emptyValue='""', **_CSV_TEXT).csv(path)
