"""Declared schemas of the input feeds and of every stage table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "date": T.DateType(), "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(), "float": T.FloatType(),
    "array<float>": T.ArrayType(T.FloatType()), "array<string>": T.ArrayType(T.StringType()),
    "array<double>": T.ArrayType(T.DoubleType()),
    "map<string,bigint>": T.MapType(T.StringType(), T.LongType()),
}


def schema_of(spec: str) -> T.StructType:
    """StructType from "name type, name type, ..." using the simple types above."""
    fields = []
    for part in spec.split(", "):
        name, dtype = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[dtype.strip()], True))
    return T.StructType(fields)


# Raw daily feed as delivered: one line per record, dates still text.
STORE_DAILY = schema_of(
    "ingest_seq bigint, received_at timestamp_ntz, date string, "
    "store_id string, product_id string, category string, region string, "
    "inventory_level bigint, units_sold bigint, units_ordered bigint, "
    "dataset_demand_forecast double, price double, discount double, "
    "weather_condition string, holiday_or_promo_flag int, "
    "competitor_price double, seasonality string")

# Cleaned daily table: the feed with ids stripped and dates typed.
CLEANED_DAILY = schema_of(
    "ingest_seq bigint, received_at timestamp_ntz, date date, "
    "store_id string, product_id string, category string, region string, "
    "inventory_level bigint, units_sold bigint, units_ordered bigint, "
    "dataset_demand_forecast double, price double, discount double, "
    "weather_condition string, holiday_or_promo_flag int, "
    "competitor_price double, seasonality string")

FORECAST_RUNS = schema_of(
    "forecast_id bigint, run_at timestamp_ntz, store_id string, "
    "product_id string, forecast_7_day_demand double, model_used string")

ACTION_DECISIONS = schema_of(
    "decision_id bigint, action_id string, decision string, "
    "approved_by string, decided_at timestamp_ntz")

APPROVAL_LEDGER = schema_of(
    "action_id string, date date, store_id string, product_id string, "
    "recommended_action string, recommended_quantity bigint, "
    "approval_status string, approved_by string, "
    "approval_timestamp timestamp_ntz")

POLICY_DOCS = schema_of(
    "doc_id bigint, file_name string, body string, updated_at timestamp_ntz")

CHUNK_VECTORS = schema_of(
    "vec_id bigint, file_name string, chunk_no int, chunk_text string, "
    "embedding array<float>")

DOC_QUESTIONS = schema_of(
    "question_id bigint, question string, asked_at timestamp_ntz, "
    "embedding array<float>")

INPUT_SCHEMAS = {
    "store_daily": STORE_DAILY,
    "resent_daily": STORE_DAILY,
    "forecast_runs": FORECAST_RUNS,
    "action_decisions": ACTION_DECISIONS,
    "approval_ledger": APPROVAL_LEDGER,
    "policy_docs": POLICY_DOCS,
    "chunk_vectors": CHUNK_VECTORS,
    "doc_questions": DOC_QUESTIONS,
}

LATEST_FORECAST = schema_of(
    "store_id string, product_id string, forecast_7_day_demand double, "
    "model_used string, run_at timestamp_ntz")


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Raise ValueError naming every required column that is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    require_columns(df, schema.fieldNames(), what)
    return df.select([df[f.name].cast(f.dataType).alias(f.name)
                      for f in schema.fields])
