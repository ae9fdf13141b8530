"""Small hand-written event tables for rule-level tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from clicktide.schema import EVENT_SCHEMA

T = dt.datetime


def ev(i, at, ip, etype, channel, target=None, amount=None, duration=None, session=None, uri=None, user=None):
    return (str(i), user or f"user-{ip}", session or f"s-{ip}", ip, etype, uri or "/", target, amount,
            channel, duration, at)


# The golden day set: thresholds of 2 page views and 1 purchase.
GOLDEN = [
    ev(1, T(2024, 3, 1, 0, 0, 0), "10.0.0.9", "PAGE_VIEW", "ad"),
    ev(2, T(2024, 3, 1, 0, 0, 1), "10.0.0.9", "PAGE_VIEW", "ad"),
    ev(3, T(2024, 3, 1, 0, 0, 2), "10.0.0.9", "PURCHASE", "ad", "PROD-101", 100000),
    ev(4, T(2024, 3, 1, 0, 0, 3), "10.0.0.9", "CLICK", "ad", "btn-a"),
    ev(5, T(2024, 3, 1, 9, 0, 0), "10.0.0.1", "PAGE_VIEW", "ad"),
    ev(6, T(2024, 3, 1, 9, 0, 10), "10.0.0.1", "PURCHASE", "ad", "PROD-101", 5000),
    ev(7, T(2024, 3, 1, 9, 0, 20), "10.0.0.1", "PURCHASE", "ad", "PROD-202", 10000),
    ev(8, T(2024, 3, 1, 9, 0, 30), "10.0.0.1", "PURCHASE", "ad", "PROD-202", None),
    ev(9, T(2024, 3, 1, 9, 1, 0), "10.0.0.1", "PAGE_LEAVE", "ad", duration=9),
    ev(10, T(2024, 3, 1, 9, 2, 0), "10.0.0.1", "PAGE_LEAVE", "ad", duration=10),
    ev(11, T(2024, 3, 1, 9, 3, 0), "10.0.0.1", "PAGE_LEAVE", "ad"),
    ev(12, T(2024, 3, 1, 10, 0, 0), "10.0.0.2", "PAGE_VIEW", None),
    ev(13, T(2024, 3, 1, 10, 0, 5), "10.0.0.2", "PAGE_VIEW", None),
    ev(14, T(2024, 3, 1, 10, 0, 10), "10.0.0.2", "CLICK", None, "btn-a"),
    ev(15, T(2024, 3, 1, 10, 0, 15), "10.0.0.2", "CLICK", None, "btn-a"),
    ev(16, T(2024, 3, 1, 23, 59, 59), "10.0.0.2", "CLICK", None),
    ev(17, T(2024, 3, 1, 12, 0, 0), None, "LOGIN", "email"),
    ev(18, T(2024, 3, 2, 0, 0, 0), "10.0.0.9", "PAGE_VIEW", "ad"),
    ev(19, T(2024, 3, 2, 12, 0, 0), None, "LOGIN", "email"),
    ev(20, T(2024, 3, 2, 12, 30, 0), "10.0.0.3", "SIGN_UP", ""),
    ev(21, T(2024, 3, 3, 1, 0, 0), "10.0.0.9", "PAGE_VIEW", "ad"),
    ev(22, T(2024, 3, 3, 1, 0, 1), "10.0.0.9", "PAGE_VIEW", "ad"),
    ev(23, T(2024, 3, 3, 1, 0, 2), "10.0.0.9", "PURCHASE", "ad", "PROD-101", 5000),
]


def events_frame(spark, rows):
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, EVENT_SCHEMA).withColumn("agg_date", F.to_date("occurred_at"))
