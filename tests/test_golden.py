"""The daily rules on a hand-worked day set, with thresholds of 2 views and 1 purchase."""

import datetime as dt
from decimal import Decimal

import pytest

from clicktide.config import Config
from clicktide.operators import bots as B
from clicktide.operators import reports as P
from clicktide.operators import rollups as R
from tests.fixtures import GOLDEN, events_frame

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
CFG = Config(min_page_views=2, min_purchases=1)
DIRECT = "직접유입"


@pytest.fixture(scope="module")
def golden(spark):
    return events_frame(spark, GOLDEN)


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_bots(golden):
    bots = B.detect_bots(golden, 2, 1)
    assert rows(bots, ["agg_date", "ip"]) == [(D1, "10.0.0.9", 2, 1), (D3, "10.0.0.9", 2, 1)]


def test_channel_summary(golden):
    clean = B.clean_events(golden, CFG)
    got = rows(R.channel_summary(clean, CFG), ["agg_date", "utm_medium"])
    z = Decimal("0.00")
    assert got == sorted([
        (D1, "ad", 7, 3, Decimal("42.86"), 15000, Decimal("7500.00"), 9, 1),
        (D1, DIRECT, 5, 0, z, 0, z, 0, 0),
        (D2, "ad", 1, 0, z, 0, z, 0, 0),
        (D2, "email", 1, 0, z, 0, z, 0, 0),
        (D2, "", 1, 0, z, 0, z, 0, 0),
    ], key=lambda r: (r[0], r[1]))


def test_hourly_and_clicks(golden):
    clean = B.clean_events(golden, CFG)
    assert rows(R.hourly_traffic(clean), ["agg_date", "hour"]) == [
        (D1, 9, 7), (D1, 10, 4), (D1, 23, 1), (D2, 0, 1), (D2, 12, 2)]
    clicks = R.click_counts(clean)
    assert sorted(rows(clicks, ["agg_date"]), key=str) == sorted(
        [(D1, DIRECT, "btn-a", 2), (D1, DIRECT, None, 1)], key=str)


def test_combined_rollups_equal_separate_ones(golden):
    clean = B.clean_events(golden, CFG)
    both = R.daily_rollups(clean, CFG)
    assert sorted(map(tuple, both.summary.collect()), key=str) == sorted(
        map(tuple, R.channel_summary(clean, CFG).collect()), key=str)
    assert sorted(map(tuple, both.hourly.collect())) == sorted(map(tuple, R.hourly_traffic(clean).collect()))
    assert sorted(map(tuple, both.clicks.collect()), key=str) == sorted(
        map(tuple, R.click_counts(clean).collect()), key=str)


def test_kpis_use_unweighted_mean(golden):
    summary = R.channel_summary(B.clean_events(golden, CFG), CFG)
    assert rows(P.daily_kpis(summary), ["agg_date"]) == [
        (D1, 12, 3, Decimal("21.43"), 15000), (D2, 3, 0, Decimal("0.00"), 0)]


def test_dense_hourly_and_dates_and_top_clicks(golden):
    clean = B.clean_events(golden, CFG)
    dense = P.dense_hourly_traffic(R.hourly_traffic(clean), order_by=None)
    assert dense.count() == 48
    summary = R.channel_summary(clean, CFG)
    assert [r[0] for r in P.available_dates(summary, 1).collect()] == ["2024-03-02"]
    assert [r[0] for r in P.available_dates(summary, 30).collect()] == ["2024-03-02", "2024-03-01"]
    labels = [r["label"] for r in P.top_clicks(R.click_counts(clean)).orderBy("rank").collect()]
    assert labels == [f"{DIRECT} / btn-a", f"{DIRECT} / null"]


def test_null_ip_rule_can_be_relaxed(golden):
    split = B.split_bots(golden, CFG, keep_null_ip=True)
    ids = {r["id"] for r in split.clean.collect()}
    assert "17" in ids and "19" in ids and "1" not in ids
