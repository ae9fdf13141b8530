"""Sketch answers stay inside their error bounds; alternative plans give the same rows."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from clicktide.config import Config
from clicktide.operators import approx as A
from clicktide.operators import bots as B
from clicktide.operators import reports as P
from clicktide.operators import rollups as R
from clicktide.plans import jobs
from clicktide.sources.tables import web_events
from tests.fixtures import ev, events_frame


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return B.clean_events(web_events(spark, os.path.join(data_dir, "sf0.01"))).cache()


def test_distinct_visitors_within_five_percent(clean):
    exact = clean.groupBy("agg_date", "utm_medium").agg(F.count_distinct("user_id").alias("exact"))
    got = A.approx_daily_visitors(clean).join(exact, ["agg_date", "utm_medium"])
    assert got.count() == exact.count()
    assert got.where(F.abs(F.col("est_visitors") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_dwell_quantiles_within_one_percent_of_rank(clean):
    q = {(r["agg_date"], r["utm_medium"]): r for r in A.approx_dwell_quantiles(clean).collect()}
    values = {}
    for r in clean.where("event_type = 'PAGE_LEAVE' AND duration_seconds IS NOT NULL").select(
            "agg_date", "utm_medium", "duration_seconds").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert set(q) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[key]["n"] == n
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = q[key][col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            target = math.ceil(qq * n)
            # The value's rank range [lo, hi] must come within 1% of n of the target rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_targets_bounds(clean):
    clicks = clean.where("event_type = 'CLICK' AND target_id IS NOT NULL")
    exact = {(r[0], r[1]): r[2] for r in clicks.groupBy("agg_date", "target_id").count().collect()}
    totals = {r[0]: r[1] for r in clicks.groupBy("agg_date").count().collect()}
    got = A.approx_top_targets(clean, 10).collect()
    by_day = {}
    for r in got:
        by_day.setdefault(r["agg_date"], []).append(r)
        assert abs(r["est_clicks"] - exact[(r["agg_date"], r["target_id"])]) <= 0.001 * totals[r["agg_date"]]
    for day, n in totals.items():
        counts = sorted((c for (d, _), c in exact.items() if d == day), reverse=True)
        kth = counts[min(9, len(counts) - 1)]
        shown = {r["target_id"] for r in by_day.get(day, [])}
        for (d, t), c in exact.items():
            if d == day and c > kth + 0.002 * n:
                assert t in shown


def test_heavy_ips_are_exact(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = sorted(map(tuple, jobs.approx_heavy_ips(spark, root).collect()))
    exact = sorted(map(tuple, jobs.heavy_viewer_ips(spark, root).where("ip IS NOT NULL").collect()))
    assert got == exact and got


def test_salted_shuffle_equals_broadcast_with_a_hot_address(spark):
    # Made-up events: a hot address holds a third of the rows; forcing the shuffle path
    # must not change results.
    day = dt.datetime(2024, 7, 1, 8, 0, 0)
    rows = []
    for i in range(900):
        rows.append(ev(i, day + dt.timedelta(seconds=i), "hot", "PAGE_VIEW" if i % 9 else "PURCHASE", "ad"))
    for i in range(1800):
        ip = None if i % 50 == 0 else f"10.0.{i % 40}.1"
        rows.append(ev(10000 + i, day + dt.timedelta(seconds=i), ip, "CLICK", None, f"t{i % 7}"))
    frame = events_frame(spark, rows)
    small = Config(min_page_views=100, min_purchases=10)
    forced = Config(min_page_views=100, min_purchases=10, broadcast_max_rows=0, salt_buckets=8)
    a = B.split_bots(frame, small).clean
    b = B.split_bots(frame, forced).clean
    assert a.count() == b.count() == 1800 - 36
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_dashboard_matches_day_lookups(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    row = jobs.dashboard(spark, root).collect()
    assert len(row) == 1
    day = row[0]["agg_date"]
    saved = spark.read.parquet(os.path.join(root, "saved_channel_summary.parquet"))
    assert day == saved.agg(F.max("agg_date")).first()[0]
    clicks = spark.read.parquet(os.path.join(root, "saved_click_counts.parquet"))
    expected = [tuple(r)[1:] for r in P.clicks_for_day(clicks, day).collect()]
    got = [tuple(r) for r in row[0]["clicks"]]
    assert [g[2] for g in got] == [e[2] for e in expected]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert len(row[0]["aggregation"]) == saved.where(F.col("agg_date") == day).count()
    hours = [t["hour"] for t in row[0]["traffic"]]
    assert hours == sorted(hours)
