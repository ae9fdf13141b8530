"""Edge cases of the rules: thresholds, days, NULL addresses, rounding, ties, zones."""

import datetime as dt
from decimal import Decimal

from clicktide.config import Config
from clicktide.functions import conversion_rate
from clicktide.operators import bots as B
from clicktide.operators import reports as P
from clicktide.operators import rollups as R
from tests.fixtures import GOLDEN, ev, events_frame

T = dt.datetime


def burst(ip, day, views, purchases, start_id):
    """Made-up page views and purchases of one address on one day."""
    out, i = [], start_id
    for n in range(views):
        out.append(ev(i, T(day.year, day.month, day.day, 10, 0, 0) + dt.timedelta(seconds=n), ip, "PAGE_VIEW", "ad"))
        i += 1
    for n in range(purchases):
        out.append(ev(i, T(day.year, day.month, day.day, 11, 0, 0) + dt.timedelta(seconds=n), ip, "PURCHASE", "ad",
                      "P", 100))
        i += 1
    return out


def test_default_thresholds_are_inclusive_and_combined(spark):
    d = dt.date(2024, 5, 1)
    rows = burst("a", d, 1000, 50, 0) + burst("b", d, 999, 50, 10000) + burst("c", d, 1000, 49, 20000)
    bots = B.detect_bots(events_frame(spark, rows))
    assert [r["ip"] for r in bots.collect()] == ["a"]


def test_counts_split_over_midnight_never_combine(spark):
    rows = burst("a", dt.date(2024, 5, 1), 500, 25, 0) + burst("a", dt.date(2024, 5, 2), 500, 25, 10000)
    assert B.detect_bots(events_frame(spark, rows)).count() == 0


def test_busy_null_ip_is_never_a_bot(spark):
    rows = burst(None, dt.date(2024, 5, 1), 1000, 50, 0)
    frame = events_frame(spark, rows)
    assert B.detect_bots(frame).count() == 0
    assert B.clean_events(frame).count() == 1050


def test_conversion_rounding_divides_before_multiplying(spark):
    df = spark.createDataFrame([(23, 160), (0, 5), (1, 3)], "p long, t long")
    got = [r[0] for r in df.select(conversion_rate("p", "t")).collect()]
    assert got == [Decimal("14.37"), Decimal("0.00"), Decimal("33.33")]


def test_click_ranking_breaks_ties_by_channel_then_target(spark):
    day = dt.date(2024, 6, 1)
    data = [(day, ch, f"t{i}", 5) for ch in ("b", "a") for i in range(6)]
    clicks = spark.createDataFrame(data, "agg_date date, utm_medium string, target_id string, click_count long")
    top = [(r["utm_medium"], r["target_id"]) for r in P.top_clicks(clicks, 10).orderBy("rank").collect()]
    assert top == [("a", f"t{i}") for i in range(6)] + [("b", f"t{i}") for i in range(4)]


def test_date_list_keeps_newest(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(31)]
    summary = spark.createDataFrame(days, "agg_date date")
    got = [r[0] for r in P.available_dates(summary, 30).collect()]
    assert len(got) == 30 and got[0] == "2024-01-31" and got[-1] == "2024-01-02"


def test_results_do_not_depend_on_session_time_zone(spark):
    cfg = Config(min_page_views=2, min_purchases=1)
    seen = []
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Seoul", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            frame = events_frame(spark, GOLDEN)
            clean = B.clean_events(frame, cfg)
            seen.append((sorted(map(tuple, R.channel_summary(clean, cfg).collect()), key=str),
                         sorted(map(tuple, R.hourly_traffic(clean).collect()))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert seen[0] == seen[1] == seen[2]


def test_weblog_view_is_queryable_by_sql(spark, data_dir):
    import os

    from clicktide.plans import jobs

    root = os.path.join(data_dir, "sf0.001")
    view = jobs.weblog_view(spark, root)
    counted = spark.sql("SELECT count(*) AS n, count_if(utm_medium IS NULL) AS nulls FROM weblog").first()
    assert counted["n"] == view.count() and counted["nulls"] == 0
    raw = spark.read.parquet(os.path.join(root, "web_events.parquet"))
    assert counted["n"] == raw.count()
