"""Daily rollups over clean events: channel summary, hourly traffic, click counts.

Each rollup is a single hash aggregate with conditional expressions, so a day
and channel with no purchases or page leaves still gets its row (the effect of
the left joins the rules are stated in) without any join. ``daily_rollups``
computes all three from one scan with GROUPING SETS.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.config import CLICK, DEFAULT, PAGE_LEAVE, PURCHASE, Config
from clicktide.functions import conversion_rate, default_channel, event_hour, is_type
from clicktide.operators.bots import timed
from clicktide.schema import CLICK_COLUMNS, HOURLY_COLUMNS, SUMMARY_COLUMNS
from clicktide.workspace import materialize


def _purchase_amount() -> Column:
    return F.when(is_type(PURCHASE), F.col("amount"))


def _leave_duration() -> Column:
    return F.when(is_type(PAGE_LEAVE), F.col("duration_seconds"))


def summary_aggregates(bounce_seconds: int = DEFAULT.bounce_seconds) -> list[Column]:
    """Raw per-group metrics of the channel summary, before display rounding."""
    return [
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(is_type(PURCHASE)).alias("purchase_count"),
        F.sum(_purchase_amount()).alias("total_amount_raw"),
        F.avg(_purchase_amount()).alias("avg_amount_raw"),
        F.avg(_leave_duration()).alias("avg_duration_raw"),
        F.count_if(is_type(PAGE_LEAVE) & (F.col("duration_seconds") < F.lit(bounce_seconds))).alias("bounce_count"),
    ]


def finalize_summary(raw: DataFrame) -> DataFrame:
    """Fill missing metrics with 0, truncate mean dwell time, cast to decimals.

    The three roundings differ on purpose: the rate is rounded in doubles to 2
    places, the mean amount is rounded by its decimal(10,2) cast, and the mean
    dwell time is truncated toward zero.
    """
    return raw.select(
        "agg_date", "utm_medium",
        F.col("total_count").cast("bigint").alias("total_count"),
        F.col("purchase_count").cast("bigint").alias("purchase_count"),
        conversion_rate("purchase_count", "total_count").alias("conversion_rate"),
        F.coalesce(F.col("total_amount_raw"), F.lit(0)).cast("bigint").alias("total_amount"),
        F.coalesce(F.col("avg_amount_raw").cast("decimal(10,2)"), F.lit(0).cast("decimal(10,2)")).alias("avg_amount"),
        F.coalesce(F.col("avg_duration_raw").cast("bigint"), F.lit(0).cast("bigint")).alias("avg_duration_seconds"),
        F.col("bounce_count").cast("bigint").alias("bounce_count"),
    )


def channel_summary(clean: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Per (agg_date, utm_medium): traffic, purchases, conversion, revenue, dwell, bounces."""
    raw = clean.groupBy("agg_date", "utm_medium").agg(*summary_aggregates(config.bounce_seconds))
    return finalize_summary(raw).select(*SUMMARY_COLUMNS)


def channel_summary_with_bots(ev: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """The channel summary over all timed events, no bot removed."""
    defaulted = timed(ev).withColumn("utm_medium", default_channel("utm_medium", config.direct_label))
    return channel_summary(defaulted, config)


def channel_traffic(clean: DataFrame) -> DataFrame:
    """Per (agg_date, utm_medium): total_count of events of every type."""
    return clean.groupBy("agg_date", "utm_medium").agg(F.count(F.lit(1)).alias("total_count"))


def channel_purchases(clean: DataFrame) -> DataFrame:
    """Per (agg_date, utm_medium) with purchases: count, sum and raw mean amount."""
    return (clean.where(is_type(PURCHASE)).groupBy("agg_date", "utm_medium")
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 F.sum("amount").alias("total_amount"),
                 F.avg("amount").alias("avg_amount")))


def channel_engagement(clean: DataFrame, bounce_seconds: int = DEFAULT.bounce_seconds) -> DataFrame:
    """Per (agg_date, utm_medium) with page leaves: raw mean dwell time and bounces."""
    return (clean.where(is_type(PAGE_LEAVE)).groupBy("agg_date", "utm_medium")
            .agg(F.avg("duration_seconds").alias("avg_duration_seconds"),
                 F.count_if(F.col("duration_seconds") < F.lit(bounce_seconds)).alias("bounce_count")))


def hourly_traffic(clean: DataFrame) -> DataFrame:
    """Per (agg_date, hour): clean events of every type; empty hours are absent."""
    return (clean.groupBy("agg_date", event_hour("occurred_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("total_count")).select(*HOURLY_COLUMNS))


def click_counts(clean: DataFrame) -> DataFrame:
    """Per (agg_date, utm_medium, target_id): CLICK events; a NULL target is a group."""
    return (clean.where(is_type(CLICK)).groupBy("agg_date", "utm_medium", "target_id")
            .agg(F.count(F.lit(1)).alias("click_count")).select(*CLICK_COLUMNS))


@dataclass(frozen=True)
class Rollups:
    """The three daily result tables computed together."""

    summary: DataFrame
    hourly: DataFrame
    clicks: DataFrame


def daily_rollups(clean: DataFrame, config: Config = DEFAULT, materialized: bool = False) -> Rollups:
    """All three rollups from one scan and one shuffle.

    GROUPING SETS over (agg_date, utm_medium), (agg_date, hour) and
    (agg_date, utm_medium, click_target, is_click) expands each clean row three
    ways before the partial aggregate, which is cheaper than reading the events
    three times. Non-click rows share one NULL click target, so they add only
    one group per channel. The combined result is small (days x channels x
    targets) and is split by grouping id; with ``materialized`` it is computed
    once and checkpointed, so the three tables can be written without
    re-reading the events.
    """
    keyed = clean.select(
        "agg_date", "utm_medium",
        event_hour("occurred_at").alias("hour"),
        is_type(CLICK).alias("is_click"),
        F.when(is_type(CLICK), F.col("target_id")).alias("click_target"),
        "event_type", "amount", "duration_seconds")
    sets = [["agg_date", "utm_medium"], ["agg_date", "hour"],
            ["agg_date", "utm_medium", "is_click", "click_target"]]
    agg = keyed.groupingSets(
        [[F.col(c) for c in s] for s in sets],
        "agg_date", "utm_medium", "hour", "is_click", "click_target",
    ).agg(F.grouping_id().alias("_gid"), *summary_aggregates(config.bounce_seconds))
    if materialized:
        agg = materialize(agg)
    # grouping_id bits follow the key order (agg_date, utm_medium, hour, is_click, click_target);
    # a set bit means the key is aggregated away.
    gid_summary = 0b00111
    gid_hourly = 0b01011
    gid_clicks = 0b00100
    summary = finalize_summary(agg.where(F.col("_gid") == gid_summary)).select(*SUMMARY_COLUMNS)
    hourly = (agg.where(F.col("_gid") == gid_hourly)
              .select("agg_date", F.col("hour").cast("int").alias("hour"),
                      F.col("total_count").cast("bigint").alias("total_count")))
    clicks = (agg.where((F.col("_gid") == gid_clicks) & F.col("is_click"))
              .select("agg_date", "utm_medium", F.col("click_target").alias("target_id"),
                      F.col("total_count").cast("bigint").alias("click_count")))
    return Rollups(summary=summary, hourly=hourly, clicks=clicks)
