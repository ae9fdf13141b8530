"""Questions that follow a visitor or an address through time.

None of them joins events with events. Rows are first reduced to one per visitor
or address and time, and long histories are cut into spans of time that are
handled apart and then linked by one summary row per span. So an address or a
visitor with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.config import DIRECT_LABEL, PAGE_VIEW, PURCHASE
from clicktide.functions import is_type, wall_micros

SECOND = 1_000_000
DAY = 86_400 * SECOND


def burst_ips(ev: DataFrame, seconds: int = 60, min_views: int = 30) -> DataFrame:
    """Per day and address with a burst: peak_views, peak_at and burst_views.

    The load at a page view is the number of page views of its address in the
    seconds up to it, its own time included, also back over midnight. A burst is
    a load of min_views or more; peak_at is the earliest time of the highest
    load, and burst_views counts the page views with such a load. Rows without an
    address or a time take no part; repeated rows count each time.

    Views of one address at one time are one row from the start. An address's
    time is cut into spans of ten windows; the last window of each is also given
    to the next span, which needs it to look back.
    """
    window = seconds * SECOND
    views = (ev.where(is_type(PAGE_VIEW) & F.col("ip").isNotNull() & F.col("occurred_at").isNotNull())
             .groupBy("ip", "occurred_at").agg(F.count(F.lit(1)).alias("views"))
             .withColumn("at", wall_micros("occurred_at")))
    span = F.floor(F.col("at") / (10 * window))
    later = F.floor((F.col("at") + window) / (10 * window))
    spread = views.withColumn("span", F.explode(F.when(span == later, F.array(span)).otherwise(F.array(span, later))))
    back = Window.partitionBy("ip", "span").orderBy("at").rangeBetween(1 - window, 0)
    load = spread.withColumn("load", F.sum("views").over(back)).where((F.col("span") == span) & (F.col("load") >= min_views))
    return (load.groupBy(F.to_date("occurred_at").alias("agg_date"), "ip")
            .agg(F.max(F.struct("load", -F.col("at"), "occurred_at")).alias("peak"), F.sum("views").alias("burst_views"))
            .select("agg_date", "ip", F.col("peak.load").alias("peak_views"), F.col("peak.occurred_at").alias("peak_at"), "burst_views"))


def purchase_attribution(clean: DataFrame, days: int = 7, label: str = DIRECT_LABEL) -> DataFrame:
    """Per day and credited channel: purchase_count, total_amount and recovered_count.

    A purchase over a named channel, any but label, is credited to it. A direct
    one is credited to the named channel over which the same visitor last came
    in the days before it, up to its very time; of several at one time, to the
    first in code point order. recovered_count counts direct purchases that found
    a channel so. Without one, or without a user_id, they stay direct. Per day
    the figures add up to those of the channel summary.

    A visitor's time is cut into days. Within one, a running maximum gives the
    latest named channel; across them, one row per visitor and day carries it on.
    """
    named = F.col("utm_medium") != label
    bought = is_type(PURCHASE)
    direct = bought & ~named
    sums = [F.count_if(bought).alias("purchase_count"), F.coalesce(F.sum(F.when(bought, F.col("amount"))), F.lit(0)).alias("total_amount")]
    own = (clean.where(bought & (named | F.col("user_id").isNull())).groupBy("agg_date", "utm_medium").agg(*sums)
           .withColumn("recovered_count", F.lit(0).cast("long")))

    # One row per visitor and time: the channel that the time brings, and the direct purchases made then.
    steps = (clean.where(F.col("user_id").isNotNull() & (named | direct)).groupBy("user_id", "agg_date", "occurred_at")
             .agg(F.min(F.when(named, F.col("utm_medium"))).alias("channel"), F.count_if(direct).alias("purchase_count"),
                  F.coalesce(F.sum(F.when(direct, F.col("amount"))), F.lit(0)).alias("total_amount"))
             .withColumn("at", wall_micros("occurred_at")))
    brought = F.when(F.col("channel").isNotNull(), F.struct("at", "channel"))
    so_far = Window.partitionBy("user_id", "agg_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("latest", F.max(brought).over(so_far))
    before = Window.partitionBy("user_id").orderBy("agg_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = (steps.groupBy("user_id", "agg_date").agg(F.max("latest").alias("last"), F.max("purchase_count").alias("bought"))
               .withColumn("carried", F.max("last").over(before)).where("bought > 0 and carried is not null")
               .select("user_id", "agg_date", "carried"))
    latest = F.coalesce("latest", "carried")
    found = (steps.where("purchase_count > 0").join(carried, ["user_id", "agg_date"], "left")
             .withColumn("credited", F.when(latest["at"] >= F.col("at") - days * DAY, latest["channel"])))
    recovered = (found.groupBy("agg_date", F.coalesce("credited", F.lit(label)).alias("utm_medium"))
                 .agg(F.sum("purchase_count").alias("purchase_count"), F.sum("total_amount").alias("total_amount"),
                      F.coalesce(F.sum(F.when(F.col("credited").isNotNull(), F.col("purchase_count"))), F.lit(0)).alias("recovered_count")))
    return (own.unionByName(recovered).groupBy("agg_date", "utm_medium")
            .agg(*[F.sum(c).alias(c) for c in ("purchase_count", "total_amount", "recovered_count")]))


def channel_retention(clean: DataFrame, days: int = 7) -> DataFrame:
    """Per day and channel: visitors, those who returned within the next days, and their share.

    A return is any event on a later date, in any channel. A visitor counts in
    every channel used on a day. Rows without a user_id take no part, and
    repeated rows change nothing.

    Each visitor is reduced to a row per date and channel, so looking ahead takes
    a window over dates instead of pairs of events.
    """
    seen = clean.where(F.col("user_id").isNotNull()).select("user_id", "agg_date", "utm_medium").distinct()
    ahead = Window.partitionBy("user_id").orderBy(F.unix_date("agg_date")).rangeBetween(1, days)
    return (seen.withColumn("back", F.count(F.lit(1)).over(ahead) > 0).groupBy("agg_date", "utm_medium")
            .agg(F.count(F.lit(1)).alias("visitors"), F.count_if("back").alias("returned"))
            .withColumn("return_rate", F.col("returned") / F.col("visitors")))


def product_interest(clean: DataFrame, page: str = "/item/") -> DataFrame:
    """Per product: sessions that viewed it, that bought it, that did both, and the share that bought after all.

    A product is viewed when a page view's path, without its query string, is
    page and the product's name. conversion_share is NULL without views. Rows
    without a session_id take no part, and repeated rows change nothing.
    """
    path = F.substring_index("uri", "?", 1)
    viewed = F.when(is_type(PAGE_VIEW) & path.startswith(page) & (F.length(path) > len(page)), path.substr(F.lit(len(page) + 1), F.length(path)))
    product = F.coalesce(viewed, F.when(is_type(PURCHASE), F.col("target_id")))
    sessions = (clean.where(F.col("session_id").isNotNull()).select("session_id", product.alias("product"), is_type(PURCHASE).alias("bought"))
                .where(F.col("product").isNotNull()).groupBy("product", "session_id")
                .agg(F.bool_or(~F.col("bought")).alias("viewed"), F.bool_or("bought").alias("bought")))
    return (sessions.groupBy("product")
            .agg(F.count_if("viewed").alias("viewing_sessions"), F.count_if("bought").alias("buying_sessions"),
                 F.count_if(F.col("viewed") & F.col("bought")).alias("converted_sessions"))
            .withColumn("conversion_share", F.try_divide("converted_sessions", "viewing_sessions")))
