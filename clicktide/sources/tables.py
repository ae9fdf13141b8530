"""Reading the project's Parquet tables under explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.schema import EVENT_COLUMNS, EVENT_SCHEMA, RAW_DOC_SCHEMA

SAVED_SUMMARY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("agg_date", T.DateType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("purchase_count", T.LongType()),
    T.StructField("conversion_rate", T.DecimalType(5, 2)),
    T.StructField("total_amount", T.LongType()),
    T.StructField("avg_amount", T.DecimalType(10, 2)),
    T.StructField("avg_duration_seconds", T.LongType()),
    T.StructField("bounce_count", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
SAVED_HOURLY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("agg_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("total_count", T.LongType()),
])
SAVED_CLICK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("agg_date", T.DateType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
BOT_LABEL_SCHEMA = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("agg_date", T.DateType()),
    T.StructField("ip", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("labelled_at", T.TimestampNTZType()),
])

REFRESH_RUN_SCHEMA = T.StructType([
    T.StructField("refresh_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("days", T.ArrayType(T.DateType())),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("hourly_written_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
])

TABLE_SCHEMAS = {
    "web_events": EVENT_SCHEMA,
    "raw_event_docs": RAW_DOC_SCHEMA,
    "saved_channel_summary": SAVED_SUMMARY_SCHEMA,
    "saved_hourly_traffic": SAVED_HOURLY_SCHEMA,
    "saved_click_counts": SAVED_CLICK_SCHEMA,
    "bot_labels": BOT_LABEL_SCHEMA,
    "refresh_runs": REFRESH_RUN_SCHEMA,
}


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder on any storage that Spark reads; none if it does not exist."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(target)] if files.exists(target) else []


def table_path(root: str, name: str) -> str:
    """Location of a named table below a warehouse folder: NAME.parquet, or else the folder NAME."""
    spark = SparkSession.getActiveSession()
    single = os.path.join(root, f"{name}.parquet")
    return single if spark is None or f"{name}.parquet" in folder_names(spark, root) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the project's tables under its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def with_day(ev: DataFrame) -> DataFrame:
    """Event columns as read plus agg_date, the date of occurred_at.

    A table already laid out by agg_date keeps its partition column, so day
    filters prune whole folders.
    """
    cols = [F.col(c) for c in EVENT_COLUMNS]
    if "agg_date" in ev.columns:
        return ev.select(*cols, F.col("agg_date").cast("date").alias("agg_date"))
    return ev.select(*cols, F.to_date("occurred_at").alias("agg_date"))


def read_events(spark: SparkSession, path: str, format: str = "parquet", **options: str) -> DataFrame:
    """Read an event table (one file or a folder laid out by agg_date) with agg_date.

    format and options are those of ``spark.read``, for events kept elsewhere
    than in Parquet.
    """
    schema = EVENT_SCHEMA
    if not path.endswith(".parquet") and any(n.startswith("agg_date=") for n in folder_names(spark, path)):
        schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField("agg_date", T.DateType())])
    return with_day(spark.read.format(format).options(**options).schema(schema).load(path))


def web_events(spark: SparkSession, root: str) -> DataFrame:
    """The web_events table of a warehouse folder, with agg_date."""
    return read_events(spark, table_path(root, "web_events"))
