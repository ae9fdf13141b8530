"""Visitor behaviour over clean events: pages, sessions, buyers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.config import CLICK, DEFAULT, PAGE_LEAVE, PAGE_VIEW, PURCHASE
from clicktide.functions import conversion_rate, event_hour, is_type
from clicktide.workspace import materialize


def page_dwell_by_uri(clean: DataFrame, bounce_seconds: int = DEFAULT.bounce_seconds) -> DataFrame:
    """Per (agg_date, uri) of page leaves: leave_count, truncated mean dwell, bounces."""
    return (clean.where(is_type(PAGE_LEAVE)).groupBy("agg_date", "uri")
            .agg(F.count(F.lit(1)).alias("leave_count"),
                 F.coalesce(F.avg("duration_seconds").cast("bigint"), F.lit(0).cast("bigint"))
                 .alias("avg_duration_seconds"),
                 F.count_if(F.col("duration_seconds") < F.lit(bounce_seconds)).alias("bounce_count"))
            .select("agg_date", "uri", F.col("leave_count").cast("bigint"), "avg_duration_seconds",
                    F.col("bounce_count").cast("bigint")))


FLOW_SCHEMA = ("kind string, part int, session_id string, id string, agg_date date, "
               "from_uri string, to_uri string, moves long")


def successions_walker():
    """The per-partition walk for ``page_flow_transitions``.

    Built as a nested function so Spark ships it to Python workers by value:
    the workers need pandas, not this package.
    """

    def _successions(batches):
        """Moves between consecutive views of one range partition, plus its first and last view.

        Rows arrive sorted by (session_id, occurred_at, id); copies of a document
        are adjacent and count once. Moves are counted per Arrow batch; the last
        view of each batch is carried into the next, so moves across batches are
        kept. The partition's first and last views are emitted as 'head' and
        'tail' rows for stitching moves across partitions.
        """
        import pandas as pd

        carry = None
        head = None
        part = None
        for pdf in batches:
            if pdf.empty:
                continue
            part = int(pdf["_part"].iloc[0])
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            same_doc = (pdf["id"] == pdf["id"].shift(1)) & (pdf["session_id"] == pdf["session_id"].shift(1))
            if carry is not None:
                same_doc.iloc[0] = False
            views = pdf[~same_doc].reset_index(drop=True)
            if head is None:
                head = views.iloc[0]
            nxt_session = views["session_id"].shift(-1)
            has_next = (views["session_id"] == nxt_session).fillna(False).astype(bool)
            pairs = pd.DataFrame({
                "agg_date": views["agg_date"][has_next],
                "from_uri": views["uri"][has_next],
                "to_uri": views["uri"].shift(-1)[has_next],
            })
            if not pairs.empty:
                counted = (pairs.groupby(["agg_date", "from_uri", "to_uri"], dropna=False, sort=False)
                           .size().reset_index(name="moves"))
                counted["kind"] = "move"
                counted["part"] = part
                counted["session_id"] = None
                counted["id"] = None
                yield counted[["kind", "part", "session_id", "id", "agg_date", "from_uri", "to_uri", "moves"]]
            carry = views.iloc[[-1]][["session_id", "occurred_at", "id", "uri", "agg_date", "_part"]]
        if head is not None:
            last = carry.iloc[0]
            yield pd.DataFrame([
                {"kind": "head", "part": part, "session_id": head["session_id"], "id": head["id"],
                 "agg_date": head["agg_date"], "from_uri": None, "to_uri": head["uri"], "moves": 0},
                {"kind": "tail", "part": part, "session_id": last["session_id"], "id": last["id"],
                 "agg_date": last["agg_date"], "from_uri": last["uri"], "to_uri": None, "moves": 0},
            ])

    return _successions


def page_flow_transitions(clean: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per (agg_date, from_uri, to_uri): page-view successions within sessions.

    Views are ordered by (occurred_at, id) within a session; copies of one
    document (same id) count once. Each view with a successor yields one move,
    dated by the first view's day.

    Skew-proof plan: the views are range-partitioned on (session_id,
    occurred_at, id), so even a session holding a large share of all views is
    split over many tasks. Each task walks its sorted rows once in Arrow
    batches, counting moves and reporting its first and last view; a window
    over those few head and tail rows (two per partition) adds the moves that
    cross partition boundaries.
    """
    views = (clean.where(is_type(PAGE_VIEW) & F.col("session_id").isNotNull())
             .select("session_id", "occurred_at", "id", "uri", "agg_date"))
    keys = ("session_id", "occurred_at", "id")
    # Without a fixed count, adaptive execution may merge neighbouring ranges,
    # which keeps them in key order.
    ranged = views.repartitionByRange(partitions, *keys) if partitions else views.repartitionByRange(*keys)
    ordered = (ranged.sortWithinPartitions(*keys)
               .withColumn("_part", F.spark_partition_id()))
    walked = materialize(ordered.mapInPandas(successions_walker(), FLOW_SCHEMA))
    local = walked.where(F.col("kind") == "move").select("agg_date", "from_uri", "to_uri", "moves")
    # At most two rows per partition: a single ordered window is cheap here.
    edges = walked.where(F.col("kind") != "move")
    order = Window.orderBy("part", F.when(F.col("kind") == "head", 0).otherwise(1))
    stitched = (edges.select("kind", "session_id", "id", "agg_date", "from_uri",
                             F.lead("kind").over(order).alias("n_kind"),
                             F.lead("session_id").over(order).alias("n_session"),
                             F.lead("id").over(order).alias("n_id"),
                             F.lead("to_uri").over(order).alias("n_uri"))
                .where((F.col("kind") == "tail") & (F.col("n_kind") == "head")
                       & (F.col("session_id") == F.col("n_session")) & (F.col("id") != F.col("n_id")))
                .select("agg_date", "from_uri", F.col("n_uri").alias("to_uri"), F.lit(1).cast("long").alias("moves")))
    return (local.unionByName(stitched).groupBy("agg_date", "from_uri", "to_uri")
            .agg(F.sum("moves").cast("bigint").alias("move_count")))


def purchasing_users_by_channel(clean: DataFrame) -> DataFrame:
    """Per (agg_date, utm_medium) with purchases: distinct buyers and purchase events."""
    return (clean.where(is_type(PURCHASE)).groupBy("agg_date", "utm_medium")
            .agg(F.count_distinct("user_id").cast("bigint").alias("buyers"),
                 F.count(F.lit(1)).cast("bigint").alias("purchase_count")))


def session_funnel(clean: DataFrame) -> DataFrame:
    """Per (agg_date, utm_medium): sessions, and those that viewed, clicked, purchased.

    Sessions are first reduced to one row per (day, channel, session) with
    three flags, so the distinct counts become plain sums.
    """
    per_session = (clean.where(F.col("session_id").isNotNull())
                   .groupBy("agg_date", "utm_medium", "session_id")
                   .agg(F.max(is_type(PAGE_VIEW).cast("int")).alias("v"),
                        F.max(is_type(CLICK).cast("int")).alias("c"),
                        F.max(is_type(PURCHASE).cast("int")).alias("p")))
    return (per_session.groupBy("agg_date", "utm_medium")
            .agg(F.count(F.lit(1)).cast("bigint").alias("sessions"),
                 F.sum("v").cast("bigint").alias("viewed"),
                 F.sum("c").cast("bigint").alias("clicked"),
                 F.sum("p").cast("bigint").alias("purchased")))


def product_sales(clean: DataFrame) -> DataFrame:
    """Per (agg_date, target_id) of purchases: events, revenue, and priced events."""
    return (clean.where(is_type(PURCHASE)).groupBy("agg_date", "target_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("purchase_count"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("total_amount"),
                 F.count("amount").cast("bigint").alias("priced_count")))


def session_stats(clean: DataFrame) -> DataFrame:
    """One row per session: first/last time, events, page views, purchase flag, revenue, span.

    Copies of a document (same id) count once: rows are reduced per
    (session_id, id) before the per-session aggregate, so a hot session is
    combined map-side rather than gathered into one task.
    """
    # Fixed-width measures only, so both steps stay hash aggregates.
    per_doc = (clean.where(F.col("session_id").isNotNull())
               .groupBy("session_id", "id")
               .agg(F.max("occurred_at").alias("occurred_at"),
                    F.max(is_type(PAGE_VIEW).cast("int")).alias("view"),
                    F.max(is_type(PURCHASE).cast("int")).alias("purchase"),
                    F.max(F.when(is_type(PURCHASE), F.col("amount"))).alias("amount")))
    sessions = per_doc.groupBy("session_id").agg(
        F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"),
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
        F.sum("view").cast("bigint").alias("page_views"),
        (F.max("purchase") == F.lit(1)).alias("purchased"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("revenue"))
    return sessions.select(
        "session_id", "first_at", "last_at", "event_count", "page_views", "purchased", "revenue",
        F.timestamp_diff("SECOND", F.col("first_at"), F.col("last_at")).cast("bigint").alias("span_seconds"))


def hourly_conversion(clean: DataFrame) -> DataFrame:
    """Per (agg_date, hour): clean events, purchases and their conversion rate.

    The rate follows the channel summary's rule (divide in doubles, times 100,
    round half up to 2 places), so hours where buying drops stand out.
    """
    return (clean.groupBy("agg_date", event_hour("occurred_at").alias("hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("total_count"),
                 F.count_if(is_type(PURCHASE)).cast("bigint").alias("purchase_count"))
            .select("agg_date", F.col("hour").cast("int").alias("hour"), "total_count", "purchase_count",
                    conversion_rate("purchase_count", "total_count").alias("conversion_rate")))


def session_entry_exit_pages(clean: DataFrame) -> DataFrame:
    """Per (agg_date, uri): sessions entering and leaving the site on that page.

    A session's entry page is its first page view and its exit page its last,
    by (occurred_at, id); each is dated by that view's day. Sessions are reduced
    with min/max aggregates, so a long session is combined map-side.
    """
    views = (clean.where(is_type(PAGE_VIEW) & F.col("session_id").isNotNull())
             .select("session_id", F.struct("occurred_at", "id", "uri", "agg_date").alias("v")))
    per = views.groupBy("session_id").agg(F.min("v").alias("first"), F.max("v").alias("last"))
    ends = F.array(F.struct("first.agg_date", "first.uri", F.lit(1).alias("entry")),
                   F.struct("last.agg_date", "last.uri", F.lit(0).alias("entry")))
    return (per.select(F.inline(ends)).groupBy("agg_date", "uri")
            .agg(F.sum("entry").cast("bigint").alias("entries"),
                 F.sum(1 - F.col("entry")).cast("bigint").alias("exits")))


def channel_revenue_per_visitor(clean: DataFrame) -> DataFrame:
    """Per (agg_date, utm_medium): clean revenue, distinct visitors and revenue per visitor."""
    return (clean.groupBy("agg_date", "utm_medium")
            .agg(F.coalesce(F.sum(F.when(is_type(PURCHASE), F.col("amount"))), F.lit(0)).cast("bigint")
                 .alias("revenue"),
                 F.count_distinct("user_id").cast("bigint").alias("visitors"))
            .withColumn("revenue_per_visitor",
                        F.try_divide(F.col("revenue").cast("double"), F.col("visitors").cast("double"))))
