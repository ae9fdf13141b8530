"""Input quality and reconciliation: duplicates, schema breaks, late arrivals, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.config import KNOWN_EVENT_TYPES, PAGE_LEAVE, PURCHASE
from clicktide.functions import is_type, truncate_seconds
from clicktide.schema import EVENT_COLUMNS
from clicktide.workspace import materialize


def dedupe_events(ev: DataFrame) -> DataFrame:
    """One row per document id.

    A document read twice appears as identical rows, so dropping whole-row
    copies leaves one row per id; events indexed twice under different ids are
    different documents and stay. Grouping on the whole row keeps this a hash
    aggregate (with map-side removal of copies that share a task) instead of
    the sort that picking first values per id would need.
    """
    return ev.select(*EVENT_COLUMNS).distinct()


def event_quality_report(ev: DataFrame) -> DataFrame:
    """Per agg_date (NULL for rows without time): counts of rows breaking expectations.

    Two-level aggregation: per (agg_date, id) first, which also yields the
    repeated-id count, then per day.
    """
    flags = ev.select(
        "agg_date", "id",
        F.col("ip").isNull().cast("int").alias("null_ip"),
        (~F.coalesce(F.col("event_type").isin(*KNOWN_EVENT_TYPES), F.lit(False))).cast("int").alias("unknown_type"),
        F.col("utm_medium").isNull().cast("int").alias("direct"),
        (is_type(PURCHASE) & F.col("amount").isNull()).cast("int").alias("purchase_no_amount"),
        F.coalesce(F.col("amount") < 0, F.lit(False)).cast("int").alias("negative_amount"),
        (is_type(PAGE_LEAVE) & F.col("duration_seconds").isNull()).cast("int").alias("leave_no_duration"),
    )
    measures = ["null_ip", "unknown_type", "direct", "purchase_no_amount", "negative_amount", "leave_no_duration"]
    per_id = flags.groupBy("agg_date", "id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(m).alias(m) for m in measures])
    return (per_id.groupBy("agg_date")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 *[F.sum(m).cast("bigint").alias(m) for m in measures],
                 F.sum(F.col("rows") - 1).cast("bigint").alias("repeated_id"))
            .select("agg_date", "rows", *measures, "repeated_id"))


def late_arrival_stats(docs: DataFrame) -> DataFrame:
    """Per event day of accepted documents: how many arrived after the day and how late.

    ``docs`` are decoded, accepted documents with ingested_at. max_delay_seconds
    is measured from occurred_at cut to the whole second; beyond_week counts
    documents arriving more than 7 days after the day's start.
    """
    timed = docs.where(F.col("occurred_at").isNotNull())
    day_start = F.col("agg_date").cast("timestamp_ntz")
    delay = F.timestamp_diff("SECOND", truncate_seconds("occurred_at"), F.col("ingested_at"))
    return (timed.groupBy("agg_date")
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.count_if(F.to_date("ingested_at") > F.col("agg_date")).alias("late_docs"),
                 F.max(delay).cast("bigint").alias("max_delay_seconds"),
                 F.count_if(F.col("ingested_at") > day_start + F.expr("INTERVAL 7 DAYS")).alias("beyond_week"))
            .select("agg_date", F.col("docs").cast("bigint"), F.col("late_docs").cast("bigint"),
                    "max_delay_seconds", F.col("beyond_week").cast("bigint")))


def result_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored vs recomputed channel totals per (agg_date, utm_medium) on common dates.

    A stored row with NULL channel matches nothing and is left out. Both sides
    are result tables (days x channels), so the full outer join is small.
    """
    fresh = materialize(fresh)  # read for its dates and its totals
    s = stored.where(F.col("utm_medium").isNotNull()).select(
        "agg_date", "utm_medium", F.col("total_count").alias("stored_total"))
    f = fresh.select("agg_date", "utm_medium", F.col("total_count").alias("fresh_total"))
    common = stored.select("agg_date").distinct().join(fresh.select("agg_date").distinct(), ["agg_date"])
    both = s.join(f, ["agg_date", "utm_medium"], "full_outer").join(common, ["agg_date"], "left_semi")
    diff = F.coalesce(F.col("fresh_total"), F.lit(0)) - F.coalesce(F.col("stored_total"), F.lit(0))
    return both.select("agg_date", "utm_medium", F.col("stored_total").cast("bigint"),
                       F.col("fresh_total").cast("bigint"), diff.cast("bigint").alias("diff"))
