"""Explicit schemas of the event table, raw documents and result tables.

Columns are always bound by name under these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
]
EVENT_SCHEMA = T.StructType(EVENT_FIELDS)
EVENT_COLUMNS = [f.name for f in EVENT_FIELDS]
# Event columns plus the day they fall on.
DAY_EVENT_COLUMNS = EVENT_COLUMNS + ["agg_date"]
DAY_EVENT_SCHEMA = T.StructType(EVENT_FIELDS + [T.StructField("agg_date", T.DateType())])

RAW_DOC_SCHEMA = T.StructType([
    T.StructField("doc_seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SUMMARY_METRICS = [
    "total_count", "purchase_count", "conversion_rate", "total_amount",
    "avg_amount", "avg_duration_seconds", "bounce_count",
]
SUMMARY_COLUMNS = ["agg_date", "utm_medium"] + SUMMARY_METRICS
SUMMARY_SCHEMA = T.StructType([
    T.StructField("agg_date", T.DateType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("purchase_count", T.LongType()),
    T.StructField("conversion_rate", T.DecimalType(5, 2)),
    T.StructField("total_amount", T.LongType()),
    T.StructField("avg_amount", T.DecimalType(10, 2)),
    T.StructField("avg_duration_seconds", T.LongType()),
    T.StructField("bounce_count", T.LongType()),
])
HOURLY_COLUMNS = ["agg_date", "hour", "total_count"]
HOURLY_SCHEMA = T.StructType([
    T.StructField("agg_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("total_count", T.LongType()),
])
CLICK_COLUMNS = ["agg_date", "utm_medium", "target_id", "click_count"]
CLICK_SCHEMA = T.StructType([
    T.StructField("agg_date", T.DateType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
])
BOT_COLUMNS = ["agg_date", "ip", "page_view_count", "purchase_count"]

CREATED_AT = T.StructField("created_at", T.TimestampNTZType())
UPDATED_AT = T.StructField("updated_at", T.TimestampNTZType())

# Stored layouts: results plus audit stamps, kept per agg_date.
STORED_SUMMARY_SCHEMA = T.StructType(SUMMARY_SCHEMA.fields + [CREATED_AT, UPDATED_AT])
STORED_HOURLY_SCHEMA = HOURLY_SCHEMA
STORED_CLICK_SCHEMA = T.StructType(CLICK_SCHEMA.fields + [CREATED_AT])

BOT_SCHEMA = T.StructType([
    T.StructField("agg_date", T.DateType()),
    T.StructField("ip", T.StringType()),
    T.StructField("page_view_count", T.LongType()),
    T.StructField("purchase_count", T.LongType()),
])

STORED_SCHEMAS = {
    "bots": BOT_SCHEMA,
    "channel_summary": STORED_SUMMARY_SCHEMA,
    "hourly_traffic": STORED_HOURLY_SCHEMA,
    "click_counts": STORED_CLICK_SCHEMA,
}
