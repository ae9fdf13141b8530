"""Dashboard reads over stored (or freshly computed) result tables.

All reductions that a browser would do over one day are written as grouped
DataFrame operations over every day at once: headline KPIs, dense 24-hour
series, per-channel chart series and the top clicks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.config import DEFAULT, DIRECT_LABEL, DIRECT_SHORT_LABEL
from clicktide.functions import channel_label, click_label

SUMMARY_ROW = ["utm_medium", "total_count", "purchase_count", "conversion_rate", "total_amount",
               "avg_amount", "avg_duration_seconds", "bounce_count"]


def daily_kpis(summary: DataFrame) -> DataFrame:
    """Per day: summed events, purchases, revenue and the unweighted mean channel rate.

    Every channel row weighs the same in avg_conversion_rate (a NULL rate counts
    as 0); the mean is taken in decimals and rounded half up to 2 places.
    """
    rate = F.coalesce(F.col("conversion_rate"), F.lit(0).cast("decimal(5,2)"))
    return (summary.groupBy("agg_date")
            .agg(F.sum("total_count").cast("bigint").alias("total_count"),
                 F.sum("purchase_count").cast("bigint").alias("purchase_count"),
                 F.round(F.avg(rate), 2).cast("decimal(5,2)").alias("avg_conversion_rate"),
                 F.sum("total_amount").cast("bigint").alias("total_amount"))
            .select("agg_date", "total_count", "purchase_count", "avg_conversion_rate", "total_amount"))


def dense_hourly_traffic(hourly: DataFrame, order_by: str | None = "id") -> DataFrame:
    """Each day with hourly rows expanded to hours 0 to 23, 0 where no row exists.

    Where an hour is stored more than once the row that sorts last by
    ``order_by`` (the last written) wins. The 24-hour grid is generated per day
    from the day list, then left-joined on (agg_date, hour).
    """
    if order_by and order_by in hourly.columns:
        latest = (hourly.groupBy("agg_date", "hour")
                  .agg(F.max_by("total_count", order_by).alias("total_count")))
    else:
        latest = hourly.groupBy("agg_date", "hour").agg(F.max("total_count").alias("total_count"))
    grid = (hourly.select("agg_date").distinct()
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    return (grid.join(latest, ["agg_date", "hour"], "left")
            .select("agg_date", F.col("hour").cast("int").alias("hour"),
                    F.coalesce(F.col("total_count"), F.lit(0)).cast("bigint").alias("total_count")))


def _click_order():
    return [F.col("click_count").desc(), F.col("utm_medium").asc_nulls_last(),
            F.col("target_id").asc_nulls_last()]


def top_clicks(clicks: DataFrame, k: int = DEFAULT.top_k, direct: str = DIRECT_SHORT_LABEL) -> DataFrame:
    """The k most clicked (channel, target) pairs of every day, ranked and labelled.

    Ties are broken by channel, then target, ascending with NULLs last. The
    rank filter directly over row_number lets Spark apply a per-partition
    group limit before the window shuffle.
    """
    w = Window.partitionBy("agg_date").orderBy(*_click_order())
    ranked = clicks.select("agg_date", "utm_medium", "target_id", "click_count",
                           F.row_number().over(w).alias("rank"))
    return (ranked.where(F.col("rank") <= F.lit(k))
            .select("agg_date", F.col("rank").cast("int").alias("rank"),
                    click_label("utm_medium", "target_id", direct).alias("label"),
                    "utm_medium", "target_id", F.col("click_count").cast("bigint").alias("click_count")))


def channel_series(summary: DataFrame, label: str = DIRECT_LABEL) -> DataFrame:
    """Per stored row: display label, and the four chart series with display defaults."""
    name, *values = _series(label)
    return summary.select("agg_date", name, "utm_medium", *values)


def _series(label: str) -> list:
    """A channel's display label and its four chart values."""
    return [channel_label("utm_medium", label).alias("label"), F.col("total_count"),
            F.coalesce(F.col("conversion_rate"), F.lit(0).cast("decimal(5,2)")).alias("conversion_rate"),
            F.col("total_amount"),
            F.coalesce(F.col("avg_duration_seconds"), F.lit(0).cast("bigint")).alias("avg_duration_seconds")]


def available_dates(summary: DataFrame, limit: int = DEFAULT.date_limit) -> DataFrame:
    """The newest distinct summarised dates as yyyy-MM-dd text, newest first."""
    return (summary.select("agg_date").where(F.col("agg_date").isNotNull()).distinct()
            .orderBy(F.col("agg_date").desc()).limit(limit)
            .select(F.date_format("agg_date", "yyyy-MM-dd").alias("agg_date")))


def _on_day(df: DataFrame, day: _dt.date) -> DataFrame:
    return df.where(F.col("agg_date") == F.lit(day))


def summary_for_day(summary: DataFrame, day: _dt.date) -> DataFrame:
    """One day's stored channel rows, unordered."""
    return _on_day(summary, day)


def traffic_for_day(hourly: DataFrame, day: _dt.date) -> DataFrame:
    """One day's hourly rows by ascending hour."""
    return _on_day(hourly, day).select("agg_date", "hour", "total_count").orderBy("hour")


def clicks_for_day(clicks: DataFrame, day: _dt.date) -> DataFrame:
    """One day's click rows, most clicked first, ties by channel then target."""
    return (_on_day(clicks, day).select("agg_date", "utm_medium", "target_id", "click_count")
            .orderBy(*_click_order()))


def newest_day(summary: DataFrame) -> DataFrame:
    """A one-row frame holding the newest summarised agg_date."""
    return summary.agg(F.max("agg_date").alias("agg_date"))


def dashboard(summary: DataFrame, hourly: DataFrame, clicks: DataFrame,
              day: _dt.date | None = None) -> DataFrame:
    """One row: a day's channel rows, hourly traffic and click counts as arrays.

    The day defaults to the newest summarised day, found by an aggregate rather
    than on the driver. Each table is filtered to that day (a semi join on one
    row, which prunes partitions of a day-partitioned store when the day is
    given) and collected into an ordered array of structs; a day absent from a
    table gives an empty array.
    """
    if day is None:
        target = newest_day(summary)
    else:
        target = summary.sparkSession.range(1).select(F.lit(day).alias("agg_date"))
    target = F.broadcast(target)

    def pick(df: DataFrame) -> DataFrame:
        if day is not None:
            df = _on_day(df, day)
        return df.join(target, ["agg_date"], "left_semi")

    agg_rows = (pick(summary).groupBy("agg_date")
                .agg(F.collect_list(F.struct(*SUMMARY_ROW)).alias("aggregation")))
    traffic_rows = (pick(hourly).groupBy("agg_date")
                    .agg(F.array_sort(F.collect_list(F.struct("hour", "total_count"))).alias("traffic")))
    # Sort key: click_count descending, then channel and target ascending, NULLs last.
    click_struct = F.struct(
        (-F.col("click_count")).alias("k0"),
        F.col("utm_medium").isNull().alias("k1"), F.col("utm_medium").alias("k2"),
        F.col("target_id").isNull().alias("k3"), F.col("target_id").alias("k4"),
        F.struct("utm_medium", "target_id", "click_count").alias("row"))
    click_rows = (pick(clicks).groupBy("agg_date")
                  .agg(F.array_sort(F.collect_list(click_struct)).alias("_c"))
                  .select("agg_date", F.transform("_c", lambda x: x["row"]).alias("clicks")))
    empty_summary = F.array().cast(agg_rows.schema["aggregation"].dataType)
    empty_traffic = F.array().cast(traffic_rows.schema["traffic"].dataType)
    empty_clicks = F.array().cast(click_rows.schema["clicks"].dataType)
    return (target.join(agg_rows, ["agg_date"], "left")
            .join(traffic_rows, ["agg_date"], "left")
            .join(click_rows, ["agg_date"], "left")
            .select("agg_date",
                    F.coalesce("aggregation", empty_summary).alias("aggregation"),
                    F.coalesce("traffic", empty_traffic).alias("traffic"),
                    F.coalesce("clicks", empty_clicks).alias("clicks")))


def dashboard_pages(summary: DataFrame, hourly: DataFrame, clicks: DataFrame, day: _dt.date | None = None,
                    label: str = DIRECT_LABEL) -> DataFrame:
    """All that the dashboard page shows, one row for each summarised day or for the given one.

    The day's headline figures; traffic, 24 hourly counts; channels, one entry
    per stored row in the order of their ids (of their names, where rows have no
    id); and top_clicks, the most clicked pairs. A day that the hourly or click
    table lacks has an empty list there.
    """
    if day is not None:
        summary, hourly, clicks = (_on_day(df, day) for df in (summary, hourly, clicks))
    row = F.struct(*[c for c in ("id", "utm_medium") if c in summary.columns][:1], F.struct(*_series(label)).alias("shown"))
    channels = summary.groupBy("agg_date").agg(F.array_sort(F.collect_list(row))["shown"].alias("channels"))
    traffic = (dense_hourly_traffic(hourly).groupBy("agg_date")
               .agg(F.array_sort(F.collect_list(F.struct("hour", "total_count")))["total_count"].alias("traffic")))
    top = (top_clicks(clicks).groupBy("agg_date")
           .agg(F.array_sort(F.collect_list(F.struct("rank", F.struct("label", "click_count").alias("shown"))))["shown"].alias("top_clicks")))
    return (daily_kpis(summary).join(traffic, "agg_date", "left").join(channels, "agg_date").join(top, "agg_date", "left")
            .select("agg_date", "total_count", "purchase_count", "avg_conversion_rate", "total_amount",
                    F.coalesce("traffic", F.array().cast("array<bigint>")).alias("traffic"), "channels",
                    F.coalesce("top_clicks", F.array().cast(top.schema["top_clicks"].dataType)).alias("top_clicks")))


def refresh_audit(summary: DataFrame, hourly: DataFrame, clicks: DataFrame, runs: DataFrame) -> DataFrame:
    """Per stored day and result table: last_written_at and the refresh that wrote it.

    Channel rows and clicks carry the time of their writing; it belongs to the
    run that lists the day and was under way then, of several to the one that
    started last. Hourly rows carry none, so for them the log of runs tells. What
    no run accounts for has a NULL refresh_id.
    """
    listed = runs.select("refresh_id", "started_at", "ended_at", "hourly_written_at", F.explode(F.array_distinct("days")).alias("agg_date"))
    written = [stored.groupBy("agg_date").agg(F.max(stamp).alias("last_written_at")).withColumn("result_table", F.lit(name))
               for name, stored, stamp in (("channel_summary", summary, "updated_at"), ("click_counts", clicks, "created_at"))]
    under_way = F.col("last_written_at").between(F.col("started_at"), F.col("ended_at"))
    stamped = (written[0].unionByName(written[1]).join(listed, "agg_date", "left").groupBy("agg_date", "result_table", "last_written_at")
               .agg(F.max(F.when(under_way, F.struct("started_at", "refresh_id")))["refresh_id"].alias("refresh_id")))
    last = F.max(F.when(F.col("hourly_written_at").isNotNull(), F.struct("hourly_written_at", "refresh_id")))
    logged = (hourly.select("agg_date").distinct().join(listed, "agg_date", "left").groupBy("agg_date").agg(last.alias("last"))
              .select("agg_date", F.lit("hourly_traffic").alias("result_table"), F.col("last.hourly_written_at").alias("last_written_at"), "last.refresh_id"))
    columns = ["agg_date", "result_table", "last_written_at", "refresh_id"]
    return stamped.select(columns).unionByName(logged.select(columns))


def channel_week_over_week(summary: DataFrame) -> DataFrame:
    """Per week (starting Monday) and channel: traffic, purchases and revenue against the week before.

    NULL stored channels are left out. The previous week is matched by date
    arithmetic, so a channel absent in the week before gets NULL previous values.
    """
    weekly = (summary.where(F.col("utm_medium").isNotNull())
              .groupBy(F.date_trunc("week", "agg_date").cast("date").alias("week_start"), "utm_medium")
              .agg(F.sum("total_count").cast("bigint").alias("total_count"),
                   F.sum("purchase_count").cast("bigint").alias("purchase_count"),
                   F.sum("total_amount").cast("bigint").alias("total_amount")))
    prev = weekly.select(F.date_add("week_start", 7).alias("week_start"), "utm_medium",
                         F.col("total_count").alias("prev_total_count"),
                         F.col("purchase_count").alias("prev_purchase_count"),
                         F.col("total_amount").alias("prev_total_amount"))
    out = weekly.join(prev, ["week_start", "utm_medium"], "left")
    change = F.try_divide((F.col("total_count") - F.col("prev_total_count")).cast("double"),
                          F.col("prev_total_count").cast("double"))
    return out.select("week_start", "utm_medium", "total_count", "purchase_count", "total_amount",
                      "prev_total_count", "prev_purchase_count", "prev_total_amount",
                      change.alias("traffic_change"))
