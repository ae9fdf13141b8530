"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clicktide.config import Config
from clicktide.operators import bots as B
from clicktide.operators import rollups as R
from clicktide.sources import documents as S
from clicktide.sources.store import ResultStore
from clicktide.sources.event_table import EventTable
from clicktide.sources.tables import read_table
from clicktide.streaming import ingest as SI
from clicktide.streaming import rollups as SR

# Low thresholds so the small tables do have bots.
CFG = Config(min_page_views=5, min_purchases=1)
TABLES = ("channel_summary", "hourly_traffic", "click_counts", "bots")


def land(raw, landing, days):
    """Append the documents of the given ingest days to the landing folder, one file per day."""
    for d in days:
        (raw.where(F.to_date("ingested_at") == F.lit(d)).coalesce(1)
         .write.mode("append").parquet(landing))


def batch_expectations(raw):
    decoded = S.decode(raw)
    ok = decoded.where(decoded["reason"].isNull())
    rows = S.as_ingested(ok)
    clean = B.clean_events(rows, CFG)
    week = ok.where(F.to_date("ingested_at") <= F.date_add("agg_date", 7))
    return {
        "channel_summary": R.channel_summary(clean, CFG),
        "click_counts": R.click_counts(clean),
        "bots": B.detect_bots(S.as_ingested(week), CFG.min_page_views, CFG.min_purchases),
        "hourly_traffic": R.hourly_traffic(B.clean_events(S.as_ingested(week), CFG)),
        "events": rows.drop("id"),
    }


def same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


@pytest.fixture(scope="module")
def streamed(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_event_docs")
    days = sorted(r[0] for r in raw.select(F.to_date("ingested_at")).distinct().collect())
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    stores = {t: ResultStore(spark, os.path.join(work, "store", t)) for t in TABLES}

    def run():
        docs = SI.document_stream(spark, landing, files_per_batch=1)
        qs = SI.start_ingest(docs, os.path.join(work, "events"), os.path.join(work, "quarantine"),
                             os.path.join(work, "ck", "ingest"))
        for t in TABLES:
            qs.append(SR.start_rollup(docs, t, os.path.join(work, "partials", t), stores[t],
                                      os.path.join(work, "ck", t), CFG, compact_every=3))
        SI.run_until_caught_up(qs)

    half = len(days) // 2
    land(raw, landing, days[:half])
    run()
    first_ids = {r["id"] for r in EventTable(spark, os.path.join(work, "events")).read().collect()}
    land(raw, landing, days[half:])
    run()
    return raw, work, stores, first_ids


def test_ingest_stream_appends_each_document_once(spark, streamed):
    raw, work, _, first_ids = streamed
    events = EventTable(spark, os.path.join(work, "events")).read()
    expected = batch_expectations(raw)["events"]
    assert same(events.drop("id"), expected)
    assert first_ids <= {r["id"] for r in events.collect()}
    quarantined = spark.read.parquet(os.path.join(work, "quarantine"))
    assert events.count() + quarantined.count() == raw.count()


@pytest.mark.parametrize("table", TABLES)
def test_rollup_stream_equals_batch(spark, streamed, table):
    raw, _, stores, _ = streamed
    got = stores[table].read(table)
    got = got.drop(*[c for c in ("created_at", "updated_at") if c in got.columns])
    assert same(got, batch_expectations(raw)[table])


def test_documents_of_closed_days_are_too_late(spark):
    # Made-up documents for the test: the third arrives eight days after its date.
    day = lambda d: dt.datetime(2026, 3, d, 12)
    view = '{"ip": "1", "eventType": "%s", "occurredAt": "2026-03-01T01:00:00"}'
    work = tempfile.mkdtemp(prefix="late-")
    store = ResultStore(spark, os.path.join(work, "store"))
    for i, (arrives, kind) in enumerate([(1, "PAGE_VIEW"), (8, "PURCHASE"), (9, "PAGE_VIEW"), (9, "PURCHASE")]):
        (spark.createDataFrame([(i, i, day(arrives), view % kind)], "doc_seq long, batch_id long, ingested_at timestamp_ntz, body string")
         .coalesce(1).write.mode("append").parquet(os.path.join(work, "landing")))
        SI.run_until_caught_up([SR.start_rollup(SI.document_stream(spark, os.path.join(work, "landing")), "bots", os.path.join(work, "partials"), store,
                                                os.path.join(work, "ck"), Config(min_page_views=1, min_purchases=1), compact_every=1)])
    assert [tuple(r) for r in store.read("bots").collect()] == [(dt.date(2026, 3, 1), "1", 1, 1)]


@pytest.mark.parametrize("table", TABLES)
def test_waiting_files_are_taken_together(spark, data_dir, table):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_event_docs")
    work = tempfile.mkdtemp(prefix="backlog-")
    raw.repartition(6).write.parquet(os.path.join(work, "landing"))
    store = ResultStore(spark, os.path.join(work, "store"))
    partials = os.path.join(work, "partials")
    SI.run_until_caught_up([SR.start_rollup(SI.document_stream(spark, os.path.join(work, "landing")), table, partials, store,
                                            os.path.join(work, "ck"), CFG)])
    assert [n for n in os.listdir(partials) if n.startswith("sums=batch-")] == ["sums=batch-0"]
    got = store.read(table)
    assert same(got.drop("created_at", "updated_at"), batch_expectations(raw)[table])
