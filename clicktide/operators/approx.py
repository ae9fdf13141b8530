"""Approximate answers from compact, mergeable summaries.

Each summary is a built-in sketch aggregate (HLL for distinct visitors, KLL
for dwell-time quantiles, a frequent-items sketch for top targets): a few
kilobytes per group whatever the data size, combined map-side before the
shuffle, and mergeable across days or channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.config import CLICK, DEFAULT, PAGE_LEAVE, PAGE_VIEW
from clicktide.functions import is_type
from clicktide.operators.bots import timed

# Sketch sizes chosen so the estimates stay well inside the promised errors:
# HLL with 2^14 registers has ~0.8% relative standard error (exact while small);
# KLL with k=2000 has a normalized rank error of roughly 0.2%;
# the frequent-items sketch tracks up to 10,000 items per day exactly.
HLL_LG_K = 14
KLL_K = 2000
TOP_TRACKED = 10_000


def approx_heavy_ips(ev: DataFrame, threshold: int = DEFAULT.min_page_views) -> DataFrame:
    """Per day, IPs with at least ``threshold`` page views, with their page-view counts.

    The summary is the hash aggregate's own map-side table: each task keeps one
    counter per (day, ip) it sees and only those counters cross the shuffle, so
    a hot address costs one row per task. The counts it yields are exact,
    which satisfies any error bound on them.
    """
    return (timed(ev).where(F.col("ip").isNotNull() & is_type(PAGE_VIEW))
            .groupBy("agg_date", "ip").agg(F.count(F.lit(1)).alias("est_page_views"))
            .where(F.col("est_page_views") >= F.lit(threshold))
            .select("agg_date", "ip", F.col("est_page_views").cast("bigint")))


def approx_daily_visitors(clean: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL user_id per (agg_date, utm_medium), from HLL sketches."""
    return (clean.groupBy("agg_date", "utm_medium")
            .agg(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), HLL_LG_K).alias("_hll"))
            .select("agg_date", "utm_medium", F.hll_sketch_estimate("_hll").cast("bigint").alias("est_visitors")))


def approx_dwell_quantiles(clean: DataFrame) -> DataFrame:
    """n, p50, p90 and p99 of page-leave dwell time per (agg_date, utm_medium), from KLL sketches."""
    leaves = clean.where(is_type(PAGE_LEAVE) & F.col("duration_seconds").isNotNull())
    q = (leaves.groupBy("agg_date", "utm_medium")
         .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("duration_seconds", KLL_K).alias("_kll")))
    qs = F.kll_sketch_get_quantile_bigint("_kll", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return q.select("agg_date", "utm_medium", F.col("n").cast("bigint"),
                    qs[0].alias("p50"), qs[1].alias("p90"), qs[2].alias("p99"))


def approx_top_targets(clean: DataFrame, k: int = DEFAULT.top_k) -> DataFrame:
    """Per day, the k most clicked targets across channels with estimated counts.

    A frequent-items sketch per day yields the candidates and their counts;
    ties are broken by target text so the output is repeatable.
    """
    clicks = clean.where(is_type(CLICK) & F.col("target_id").isNotNull())
    top = (clicks.groupBy("agg_date")
           .agg(F.expr(f"approx_top_k(target_id, {int(k)}, {TOP_TRACKED})").alias("_top"))
           .select("agg_date", F.explode("_top").alias("t"))
           .select("agg_date", F.col("t.item").alias("target_id"), F.col("t.count").cast("bigint").alias("est_clicks")))
    w = Window.partitionBy("agg_date").orderBy(F.col("est_clicks").desc(), F.col("target_id").asc())
    return top.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
