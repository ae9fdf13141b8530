"""The event table, wall-clock times, day ranges and export limits on small made-up inputs."""

import datetime as dt
import os
import tempfile

import pytest

from clicktide.operators.approx import approx_daily_visitors
from clicktide.operators.behaviour import session_entry_exit_pages
from clicktide.sources import documents as S
from clicktide.sources import event_table as ET
from clicktide.streaming import ingest as SI
from clicktide.streaming.rollups import stream_rows

RAW = "doc_seq long, batch_id long, ingested_at timestamp_ntz, body string"


def raw_docs(spark, *bodies):
    return spark.createDataFrame([(i, 0, dt.datetime(2026, 3, 9), b) for i, b in enumerate(bodies)], RAW)


def accepted(spark, *bodies):
    return S.accepted(S.decode(raw_docs(spark, *bodies)))


def test_reopened_table_sees_appended_and_streamed_rows(spark):
    work = tempfile.mkdtemp(prefix="events-")
    path = os.path.join(work, "table")
    rows = accepted(spark, '{"id": "a", "occurredAt": "2026-03-01T01:00:00"}')
    assert ET.upsert(rows, ET.EventTable(spark, path)).count() == 1
    assert ET.EventTable(spark, path).read().count() == 1
    assert ET.upsert(rows, ET.EventTable(spark, path)).count() == 0

    landing = os.path.join(work, "landing")
    raw_docs(spark, '{"id": "b", "occurredAt": "2026-03-02T01:00:00"}').write.parquet(landing)
    SI.run_until_caught_up(SI.start_ingest(SI.document_stream(spark, landing), path, os.path.join(work, "bad"),
                                           os.path.join(work, "checkpoints")))
    assert {r["id"] for r in ET.EventTable(spark, path).read().collect()} == {"a", "b"}


def test_wall_clock_survives_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        body = '{"id": "a", "occurredAt": "2026-03-08T02:30:15.75"}'
        expected = dt.datetime(2026, 3, 8, 2, 30, 15)
        assert S.as_ingested(accepted(spark, body)).first()["occurred_at"] == expected
        assert stream_rows(raw_docs(spark, body)).first()["occurred_at"] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_empty_user_id_is_a_visitor(spark):
    clean = spark.createDataFrame([(dt.date(2026, 3, 1), "cpc", ""), (dt.date(2026, 3, 1), "cpc", None)],
                                  "agg_date date, utm_medium string, user_id string")
    assert approx_daily_visitors(clean).first()["est_visitors"] == 1


def test_entry_and_exit_pages(spark):
    at = lambda h: dt.datetime(2026, 3, 1, h)
    views = [("s", at(1), "1", "/a"), ("s", at(2), "2", "/b"), ("s", at(3), "3", None), ("t", at(4), "4", "/a")]
    events = spark.createDataFrame([(s, t, i, u, dt.date(2026, 3, 1), "PAGE_VIEW") for s, t, i, u in views],
                                   "session_id string, occurred_at timestamp_ntz, id string, uri string, agg_date date, event_type string")
    got = {r["uri"]: (r["entries"], r["exits"]) for r in session_entry_exit_pages(events).collect()}
    assert got == {"/a": (2, 1), None: (0, 1)}
