"""Bot detection and removal, one calendar day at a time.

An IP is a bot on a day when it sends at least ``min_page_views`` PAGE_VIEW
events and at least ``min_purchases`` PURCHASE events on that same day. All of
its events of that day are removed. On a day with any bot, events without an
IP are removed too (a NULL address can never be shown not to be a bot).

Scale notes. Detection is one ``groupBy(agg_date, ip)`` over a scan of three
columns (ip, event_type, occurred_at); map-side partial aggregation collapses
a hot address to one row per task before the shuffle. Removal never shuffles the event table when the
bot table is small: it is materialized, its size is checked, and only then is
it broadcast. A larger bot table falls back to a shuffle anti-join whose keys
are salted, so one address holding a third of all rows is spread over many
tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.config import DEFAULT, PAGE_VIEW, PURCHASE, Config
from clicktide.functions import default_channel, is_type
from clicktide.schema import BOT_COLUMNS, DAY_EVENT_COLUMNS
from clicktide.workspace import fits_broadcast, materialize


def timed(ev: DataFrame) -> DataFrame:
    """Events that fall on a day (occurred_at not NULL)."""
    return ev.where(F.col("occurred_at").isNotNull())


def _ip_day_counts(ev: DataFrame, event_type: str, name: str, threshold: int,
                   keep_null_ip: bool) -> DataFrame:
    rows = timed(ev).where(F.col("event_type") == F.lit(event_type))
    if not keep_null_ip:
        rows = rows.where(F.col("ip").isNotNull())
    return (rows.groupBy("agg_date", "ip").agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) >= F.lit(threshold)))


def heavy_viewer_ips(ev: DataFrame, threshold: int = DEFAULT.min_page_views) -> DataFrame:
    """(agg_date, ip, page_view_count) with at least threshold PAGE_VIEW events.

    A NULL ip is its own group here and appears if it qualifies.
    """
    return _ip_day_counts(ev, PAGE_VIEW, "page_view_count", threshold, keep_null_ip=True)


def heavy_buyer_ips(ev: DataFrame, threshold: int = DEFAULT.min_purchases) -> DataFrame:
    """(agg_date, ip, purchase_count) with at least threshold PURCHASE events."""
    return _ip_day_counts(ev, PURCHASE, "purchase_count", threshold, keep_null_ip=True)


def ip_day_activity(ev: DataFrame) -> DataFrame:
    """Per (agg_date, ip) of timed events: page_view_count, purchase_count, rows.

    NULL ip forms its own group (it is needed to count NULL-ip rows dropped on
    bot days). Map-side partial aggregation sends one row per (day, ip) and
    task through the shuffle, however many events a hot address sends.
    """
    return (timed(ev)
            .groupBy("agg_date", "ip")
            .agg(F.count_if(is_type(PAGE_VIEW)).alias("page_view_count"),
                 F.count_if(is_type(PURCHASE)).alias("purchase_count"),
                 F.count(F.lit(1)).alias("rows")))


def bot_rule(min_page_views: int, min_purchases: int) -> Column:
    return ((F.col("page_view_count") >= F.lit(min_page_views))
            & (F.col("purchase_count") >= F.lit(min_purchases)))


def detect_bots(ev: DataFrame, min_page_views: int = DEFAULT.min_page_views,
                min_purchases: int = DEFAULT.min_purchases) -> DataFrame:
    """(agg_date, ip, page_view_count, purchase_count) of the day's bot IPs.

    Equal to joining heavy viewers with heavy buyers on (agg_date, ip), written
    as one aggregate with two conditional counts so the events are grouped once.
    """
    return (ip_day_activity(ev)
            .where(F.col("ip").isNotNull() & bot_rule(min_page_views, min_purchases))
            .select(*BOT_COLUMNS))


def bot_keys(bots: DataFrame, keep_null_ip: bool = False) -> DataFrame:
    """(agg_date, ip) pairs to remove: each bot, plus a NULL ip on every bot day."""
    keys = bots.select("agg_date", "ip")
    if keep_null_ip:
        return keys
    null_ips = bots.select("agg_date").distinct().withColumn("ip", F.lit(None).cast("string"))
    return keys.unionByName(null_ips)


def bot_day_stats(ev: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """A small per-day table: one row per bot IP, one remainder row per day.

    Columns: agg_date, bot_ip (NULL on the remainder row), rows,
    page_view_count, purchase_count, null_ip_rows. The remainder row sums every
    non-bot address of the day. Its size is (days + bots), so it is cheap to
    materialize, and it answers the bot list, per-day row counts and NULL-ip
    counts without touching the events again.
    """
    act = ip_day_activity(ev)
    is_bot = F.col("ip").isNotNull() & bot_rule(config.min_page_views, config.min_purchases)
    return (act.withColumn("bot_ip", F.when(is_bot, F.col("ip")))
            .groupBy("agg_date", "bot_ip")
            .agg(F.sum("rows").alias("rows"),
                 F.sum("page_view_count").alias("page_view_count"),
                 F.sum("purchase_count").alias("purchase_count"),
                 F.sum(F.when(F.col("ip").isNull(), F.col("rows")).otherwise(F.lit(0))).alias("null_ip_rows")))


def bots_from_stats(stats: DataFrame) -> DataFrame:
    """The bot table (agg_date, ip, page_view_count, purchase_count) of bot_day_stats."""
    return (stats.where(F.col("bot_ip").isNotNull())
            .select("agg_date", F.col("bot_ip").alias("ip"),
                    F.col("page_view_count").cast("bigint").alias("page_view_count"),
                    F.col("purchase_count").cast("bigint").alias("purchase_count")))


def day_totals(stats: DataFrame) -> DataFrame:
    """Per day: raw_count, bot_ip_count, bot_rows, null_ip_dropped, clean_count."""
    per_day = stats.groupBy("agg_date").agg(
        F.sum("rows").cast("bigint").alias("raw_count"),
        F.count("bot_ip").cast("bigint").alias("bot_ip_count"),
        F.sum(F.when(F.col("bot_ip").isNotNull(), F.col("rows")).otherwise(F.lit(0))).cast("bigint").alias("bot_rows"),
        F.sum("null_ip_rows").cast("bigint").alias("null_rows"))
    dropped = F.when(F.col("bot_ip_count") > 0, F.col("null_rows")).otherwise(F.lit(0)).cast("bigint")
    return per_day.select(
        "agg_date", "raw_count", "bot_ip_count", "bot_rows", dropped.alias("null_ip_dropped"),
        (F.col("raw_count") - F.col("bot_rows") - dropped).alias("clean_count"))


@dataclass(frozen=True)
class BotSplit:
    """Events after bot removal, with the bot table and per-day statistics used."""

    clean: DataFrame
    bots: DataFrame
    stats: DataFrame


def exclude_bots(ev: DataFrame, bots: DataFrame, config: Config = DEFAULT,
                 keep_null_ip: bool = False, label: str | None = None) -> DataFrame:
    """Remove every event of a bot's (agg_date, ip) and, on bot days, NULL-ip events.

    Rows with NULL occurred_at are dropped; the channel is defaulted. Other
    rows, repeated ones included, stay. ``bots`` should already be
    materialized (see ``split_bots``): its row count is checked, and only a
    table within ``config.broadcast_max_rows`` is broadcast; a larger one is
    joined by a salted shuffle.
    """
    keys = bot_keys(bots, keep_null_ip)
    events = timed(ev).withColumn(
        "utm_medium", default_channel("utm_medium", label or config.direct_label))
    if fits_broadcast(bots, config.broadcast_max_rows // 2):
        k = F.broadcast(keys).alias("k")
        e = events.alias("e")
        cond = (F.col("e.agg_date") == F.col("k.agg_date")) & F.col("e.ip").eqNullSafe(F.col("k.ip"))
        return e.join(k, cond, "left_anti").select(*DAY_EVENT_COLUMNS)
    return _salted_anti_join(events, keys, config.salt_buckets)


def _salted_anti_join(events: DataFrame, keys: DataFrame, buckets: int) -> DataFrame:
    """Shuffle anti-join on (agg_date, ip, salt) that spreads hot keys.

    Each event gets a salt from a hash of its own columns (deterministic, so a
    retried task salts identically); each key is repeated once per salt.
    """
    salt = F.pmod(F.xxhash64("id", "occurred_at", "event_type", "uri"), F.lit(buckets))
    e = events.withColumn("_salt", salt.cast("int")).alias("e")
    k = keys.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).alias("k")
    cond = ((F.col("e.agg_date") == F.col("k.agg_date")) & F.col("e.ip").eqNullSafe(F.col("k.ip"))
            & (F.col("e._salt") == F.col("k._salt")))
    return e.join(k, cond, "left_anti").select(*DAY_EVENT_COLUMNS)


def split_bots(ev: DataFrame, config: Config = DEFAULT, keep_null_ip: bool = False) -> BotSplit:
    """Detect the bots of every day in ``ev`` and remove them.

    The per-day statistics come from a narrow scan (ip, event_type,
    occurred_at) and are materialized once; the bot list used for removal and
    returned to the caller is read from them.
    """
    stats = materialize(bot_day_stats(ev, config))
    bots = bots_from_stats(stats)
    return BotSplit(clean=exclude_bots(ev, bots, config, keep_null_ip), bots=bots, stats=stats)


def clean_events(ev: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Events with bots removed per day and the channel defaulted."""
    return split_bots(ev, config).clean


def bot_traffic_share(ev: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Per day: raw_count, bot_rows, null_ip_dropped, clean_count, removed_share.

    Read from the per-day bot statistics: no join back to the events.
    """
    totals = day_totals(bot_day_stats(ev, config))
    share = (F.col("raw_count") - F.col("clean_count")).cast("double") / F.col("raw_count").cast("double")
    return totals.select("agg_date", "raw_count", "bot_rows", "null_ip_dropped", "clean_count",
                         share.alias("removed_share"))


def _grid_level(column: str, grid: list[int]) -> Column:
    """How many grid thresholds (ascending) a count reaches: 0 to len(grid)."""
    level = F.lit(0)
    for g in grid:
        level = level + (F.col(column) >= F.lit(g)).cast("int")
    return level


def bot_threshold_sweep(ev: DataFrame, page_view_grid=(250, 500, 1000, 2000),
                        purchase_grid=(10, 25, 50, 100)) -> DataFrame:
    """Bot IP-days and their rows under every pair of thresholds on a grid.

    Each (day, ip) is reduced to the highest grid level it reaches on both
    counts; a tiny (level, level) histogram is then spread to every grid pair
    at or below its levels and summed. The events are grouped once, and no
    join touches the events or the per-IP table.
    """
    pv_grid, pc_grid = sorted(int(x) for x in page_view_grid), sorted(int(x) for x in purchase_grid)
    per_ip = ip_day_activity(ev).where(F.col("ip").isNotNull())
    hist = (per_ip
            .select(_grid_level("page_view_count", pv_grid).alias("pv_level"),
                    _grid_level("purchase_count", pc_grid).alias("pc_level"), "rows")
            .where((F.col("pv_level") > 0) & (F.col("pc_level") > 0))
            .groupBy("pv_level", "pc_level")
            .agg(F.count(F.lit(1)).alias("ip_days"), F.sum("rows").alias("rows")))
    # A cell at levels (a, b) counts for every pair (i <= a, j <= b).
    spread = (hist.withColumn("pv_need", F.explode(F.sequence(F.lit(1), F.col("pv_level"))))
              .withColumn("pc_need", F.explode(F.sequence(F.lit(1), F.col("pc_level"))))
              .groupBy("pv_need", "pc_need")
              .agg(F.sum("ip_days").alias("bot_ip_days"), F.sum("rows").alias("bot_rows")))
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("pv_need"), F.lit(j + 1).alias("pc_need"),
                               F.lit(p).alias("min_page_views"), F.lit(q).alias("min_purchases"))
                      for i, p in enumerate(pv_grid) for j, q in enumerate(pc_grid)])
    grid = ev.sparkSession.range(1).select(F.explode(pairs).alias("g")).select("g.*")
    return (grid.join(F.broadcast(spread), ["pv_need", "pc_need"], "left")
            .select(F.col("min_page_views").cast("int"), F.col("min_purchases").cast("int"),
                    F.coalesce("bot_ip_days", F.lit(0)).cast("bigint").alias("bot_ip_days"),
                    F.coalesce("bot_rows", F.lit(0)).cast("bigint").alias("bot_rows")))


def bot_ip_history(ev: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Per address ever flagged: how many days, first and last day, rows removed, counts.

    Read from the per-day bot statistics, whose size is (days + bots).
    """
    bots = bot_day_stats(ev, config).where(F.col("bot_ip").isNotNull())
    return (bots.groupBy(F.col("bot_ip").alias("ip"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("flagged_days"),
                 F.min("agg_date").alias("first_day"), F.max("agg_date").alias("last_day"),
                 F.sum("rows").cast("bigint").alias("removed_rows"),
                 F.sum("page_view_count").cast("bigint").alias("page_views"),
                 F.sum("purchase_count").cast("bigint").alias("purchases")))
