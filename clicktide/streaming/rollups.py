"""Streaming daily rollups that stay exact however documents are batched.

Bots are judged per day over the whole stream, so a clean rollup cannot be
final while its day still receives documents. Each micro-batch is therefore
reduced to partial sums per (agg_date, ip, ...), with the two bot counts
alongside the rollup's own measures, and these are stored as a folder of their
own. Then the days that the batch touched are computed anew from the sums of all
batches: bots, their removal and the final grouping, which replaces those days
in the result store.

The stream keeps no state: what it knows lies in the partial table, which a
restart finds again. A batch that is repeated after a stop finds its folder
finished and only replaces its days once more. From time to time all batches so
far are added up into one folder, from which reading goes on.

Late data: a rollup with ``late_days`` drops documents that arrive more than so
many days after their date. Once documents have arrived from beyond that window,
a day is closed: the next time that batches are added up, its sums are left out.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.config import CLICK, DEFAULT, PAGE_LEAVE, PAGE_VIEW, PURCHASE, Config
from clicktide.functions import default_channel, event_hour, is_type, truncate_seconds
from clicktide.operators import bots as B
from clicktide.operators import rollups as R
from clicktide.sources import documents as S
from clicktide.sources.event_table import COMMITTED
from clicktide.sources.store import ResultStore
from clicktide.sources.tables import folder_names
from clicktide.workspace import fits_broadcast, materialize

#: Batches after which their partial sums are added up.
COMPACT_EVERY = 50


@dataclass(frozen=True)
class RollupSpec:
    """What one streaming rollup keys on and measures, and how late its documents may be."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...] = ()
    late_days: int | None = None


def stream_rows(docs: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Accepted documents as stored event rows with the channel defaulted; timed only."""
    decoded = S.decode(docs)
    rows = decoded.where(decoded["reason"].isNull()).select(
        "ingested_at", "ip", "event_type", "target_id", "amount", "duration_seconds",
        default_channel("utm_medium", config.direct_label).alias("utm_medium"),
        truncate_seconds("occurred_at").alias("occurred_at"))
    return rows.where(F.col("occurred_at").isNotNull()).withColumn("agg_date", F.to_date("occurred_at"))


def _measures(config: Config) -> dict[str, Column]:
    return {
        "rows": F.count(F.lit(1)),
        "page_views": F.count_if(is_type(PAGE_VIEW)),
        "purchases": F.count_if(is_type(PURCHASE)),
        "amount_sum": F.sum(F.when(is_type(PURCHASE), F.col("amount"))),
        "amount_n": F.count(F.when(is_type(PURCHASE), F.col("amount"))),
        "duration_sum": F.sum(F.when(is_type(PAGE_LEAVE), F.col("duration_seconds"))),
        "duration_n": F.count(F.when(is_type(PAGE_LEAVE), F.col("duration_seconds"))),
        "bounces": F.count_if(is_type(PAGE_LEAVE) & (F.col("duration_seconds") < F.lit(config.bounce_seconds))),
    }


def partial_sums(rows: DataFrame, spec: RollupSpec, config: Config = DEFAULT) -> DataFrame:
    """One batch's sums per (agg_date, ip, ...), and until when its documents arrived."""
    keyed = rows.withColumn("hour", event_hour("occurred_at")).withColumn(
        "click_target", F.when(is_type(CLICK), F.col("target_id"))).withColumn("is_click", is_type(CLICK))
    if spec.late_days is not None:
        keyed = keyed.where(F.to_date("ingested_at") <= F.date_add("agg_date", spec.late_days))
    m = _measures(config)
    return keyed.groupBy(*spec.keys).agg(*[m[name].alias(name) for name in ("rows", "page_views", "purchases", *spec.measures)],
                                         F.max(F.to_date("ingested_at")).alias("arrived"))


def bots_from_partials(partials: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Bots per day from partial rows: summed page views and purchases per (agg_date, ip)."""
    per_ip = (partials.where(F.col("ip").isNotNull()).groupBy("agg_date", "ip")
              .agg(F.sum("page_views").cast("bigint").alias("page_view_count"),
                   F.sum("purchases").cast("bigint").alias("purchase_count")))
    return per_ip.where(B.bot_rule(config.min_page_views, config.min_purchases))


def clean_partials(partials: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Partial rows with bot IPs (and NULL IPs on bot days) removed.

    The bot list is materialized and broadcast only when its size is within
    the configured limit.
    """
    bots = materialize(bots_from_partials(partials, config))
    keys = B.bot_keys(bots)
    if fits_broadcast(bots, config.broadcast_max_rows // 2):
        keys = F.broadcast(keys)
    keys = keys.alias("k")
    p = partials.alias("p")
    cond = (F.col("p.agg_date") == F.col("k.agg_date")) & F.col("p.ip").eqNullSafe(F.col("k.ip"))
    return p.join(keys, cond, "left_anti")


def finish_summary(partials: DataFrame, config: Config = DEFAULT) -> DataFrame:
    c = clean_partials(partials, config)
    raw = (c.groupBy("agg_date", "utm_medium")
           .agg(F.sum("rows").alias("total_count"), F.sum("purchases").alias("purchase_count"),
                F.sum("amount_sum").alias("total_amount_raw"),
                F.try_divide(F.sum("amount_sum").cast("double"), F.sum("amount_n").cast("double"))
                .alias("avg_amount_raw"),
                F.try_divide(F.sum("duration_sum").cast("double"), F.sum("duration_n").cast("double"))
                .alias("avg_duration_raw"),
                F.sum("bounces").alias("bounce_count")))
    return R.finalize_summary(raw)


def finish_hourly(partials: DataFrame, config: Config = DEFAULT) -> DataFrame:
    return (clean_partials(partials, config).groupBy("agg_date", "hour")
            .agg(F.sum("rows").cast("bigint").alias("total_count"))
            .select("agg_date", F.col("hour").cast("int").alias("hour"), "total_count"))


def finish_clicks(partials: DataFrame, config: Config = DEFAULT) -> DataFrame:
    return (clean_partials(partials, config).where(F.col("is_click"))
            .groupBy("agg_date", "utm_medium", F.col("click_target").alias("target_id"))
            .agg(F.sum("rows").cast("bigint").alias("click_count")))


def finish_bots(partials: DataFrame, config: Config = DEFAULT) -> DataFrame:
    return bots_from_partials(partials, config).select("agg_date", "ip", "page_view_count", "purchase_count")


SPECS = {
    "channel_summary": RollupSpec("channel_summary", ("agg_date", "ip", "utm_medium"),
                                  ("amount_sum", "amount_n", "duration_sum", "duration_n", "bounces")),
    "hourly_traffic": RollupSpec("hourly_traffic", ("agg_date", "ip", "hour"), late_days=7),
    "click_counts": RollupSpec("click_counts", ("agg_date", "ip", "utm_medium", "is_click", "click_target")),
    "bots": RollupSpec("bots", ("agg_date", "ip"), late_days=7),
}
FINISH = {"channel_summary": finish_summary, "hourly_traffic": finish_hourly,
          "click_counts": finish_clicks, "bots": finish_bots}


def _day(day: _dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


class PartialTable:
    """Partial sums of a stream's batches, each in a folder by agg_date.

    ``sums=batch-N`` holds those of one batch. ``sums=upto-N-open-D`` holds those of all
    batches up to N, for the days from D on; earlier days are closed.
    """

    def __init__(self, spark: SparkSession, path: str, spec: RollupSpec):
        self.spark, self.path, self.spec = spark, path, spec

    def _finished(self, kind: str) -> dict[int, str]:
        """Names of the finished folders of a kind by number."""
        names = [n for n in folder_names(self.spark, self.path) if n.startswith(f"sums={kind}-")]
        return {int(n.split("-")[1]): n for n in names if COMMITTED in folder_names(self.spark, f"{self.path}/{n}")}

    def first_open_day(self) -> _dt.date:
        """The first day that still takes documents."""
        whole = self._finished("upto")
        return _dt.date.fromisoformat(whole[max(whole)].split("-open-")[1]) if whole else _dt.date.min

    def add(self, number: int, sums: DataFrame) -> list[_dt.date]:
        """Store a batch's sums, unless an earlier attempt has; the days that it touches."""
        path = f"{self.path}/sums=batch-{number}"
        if number not in self._finished("batch"):
            sums.where(F.col("agg_date") >= _day(self.first_open_day())).write.mode("overwrite").partitionBy("agg_date").parquet(path)
        return sorted(_dt.date.fromisoformat(n.split("=")[1]) for n in folder_names(self.spark, path) if n.startswith("agg_date="))

    def read(self) -> DataFrame | None:
        """The sums of all batches, some keys in several rows; None before the first."""
        whole, batches = self._finished("upto"), self._finished("batch")
        last = max(whole, default=-1)
        names = ([whole[last]] if whole else []) + [name for number, name in sorted(batches.items()) if number > last]
        paths = [f"{self.path}/{n}" for n in names]
        filled = [p for p in paths if any(n.startswith("agg_date=") for n in folder_names(self.spark, p))]
        return self.spark.read.option("basePath", self.path).parquet(*filled).drop("sums") if filled else None

    def compact(self) -> None:
        """Add up all batches so far, leaving out the days that no document can reach any more."""
        rows, last = self.read(), max(self._finished("batch"), default=-1)
        if rows is None or last in self._finished("upto"):
            return
        first = self.first_open_day()
        if self.spec.late_days is not None:
            arrived = rows.agg(F.max("arrived")).first()[0]
            first = max(first, arrived - _dt.timedelta(days=self.spec.late_days))
        measures = [c for c in rows.columns if c not in (*self.spec.keys, "arrived")]
        (rows.where(F.col("agg_date") >= _day(first)).groupBy(*self.spec.keys)
         .agg(*[F.sum(c).alias(c) for c in measures], F.max("arrived").alias("arrived"))
         .write.mode("overwrite").partitionBy("agg_date").parquet(f"{self.path}/sums=upto-{last}-open-{first.isoformat()}"))


def start_rollup(docs: DataFrame, table: str, partial_path: str, store: ResultStore, checkpoint: str,
                 config: Config = DEFAULT, available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start one streaming rollup; each batch updates the touched days of ``table`` in the store."""
    spec = SPECS[table]
    partials = PartialTable(docs.sparkSession, partial_path, spec)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        days = partials.add(batch_id, partial_sums(stream_rows(batch, config), spec, config))
        if days:
            touched = partials.read().where(F.col("agg_date").isin(days))
            store.replace_days(table, FINISH[table](touched, config), days)
        if batch_id % compact_every == compact_every - 1:
            partials.compact()

    writer = docs.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
