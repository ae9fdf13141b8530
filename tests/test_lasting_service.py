"""A service that keeps running on one store: loads, the index of ids, imports and weekly turns."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clicktide.plans import duckdb_sql as Q
from clicktide.plans import jobs
from clicktide.sources import documents as S
from clicktide.sources import event_table as ET
from clicktide.sources.index_export import read_index_export
from clicktide.sources.tables import folder_names, read_table
from clicktide.streaming.ingest import document_stream
from tests.compare import assert_same, duck

RAW = "doc_seq long, batch_id long, ingested_at timestamp_ntz, body string"


def raw_docs(spark, *bodies, first=0):
    return spark.createDataFrame([(first + i, 0, dt.datetime(2026, 3, 9), b) for i, b in enumerate(bodies)], RAW)


def parses(df) -> int:
    """How often the plan parses documents; its text must not be shortened."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    try:
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_each_document_is_decoded_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    raw = read_table(spark, root, "raw_event_docs")
    once = parses(S.decode(raw))
    assert once and once == parses(S.accepted(S.decode(raw))) \
        == parses(jobs.quarantine_bad_docs(spark, root)) == parses(jobs.late_arrival_stats(spark, root))
    stream = document_stream(spark, os.path.join(root, "raw_event_docs*.parquet"))
    query = S.accepted(S.decode(stream)).writeStream.format("noop").trigger(availableNow=True).start()
    query.awaitTermination()
    assert query._jsq.streamingQuery().lastExecution().optimizedPlan().toString().count("parseJson") in (0, once)


def test_a_load_serves_storage_result_and_quarantine(spark):
    # Made-up documents for the test; one is cut off on purpose.
    path = tempfile.mkdtemp(prefix="events-")
    raw = raw_docs(spark, '{"ip": "1", "occurredAt": "2026-03-01T01:00:00.9"}', '{"ip": "2"', '{"ip": "3"}')
    rows = ET.ingest_documents(raw, ET.EventTable(spark, path))
    again = ET.EventTable(spark, path)
    assert {tuple(r) for r in rows.collect()} == {tuple(r) for r in again.read().collect()} and rows.count() == 2
    assert [(r.doc_seq, r.body, r.reason) for r in again.rejected().collect()] == [(1, '{"ip": "2"', "not_json")]
    more = raw.unionByName(raw_docs(spark, "{}", first=3))
    assert [r.doc_seq for r in again.not_loaded(more).collect()] == [3]


def test_what_a_stopped_load_left_stays_unread(spark):
    path = tempfile.mkdtemp(prefix="events-")
    table = ET.EventTable(spark, path)
    ET.ingest_documents(raw_docs(spark, '{"id": "a"}'), table)
    os.makedirs(f"{path}/appended/load=2/rejected=false")
    ET.ingest_documents(raw_docs(spark, '{"id": "b"}'), table)
    assert table.loads() == [1, 3] and {r.id for r in table.read().collect()} == {"a", "b"}


def test_only_buckets_of_the_asked_ids_are_read(spark):
    path = tempfile.mkdtemp(prefix="events-")
    table = ET.EventTable(spark, path, id_buckets=16)
    ET.ingest_documents(raw_docs(spark, *[f'{{"id": "e{i}"}}' for i in range(200)]), table)
    found = table.known_ids(spark.createDataFrame([("e7",), ("new",), (None,)], "id string"))
    assert [r.id for r in found.collect()] == ["e7"]
    files = found.inputFiles()
    assert 0 < len([f for f in files if "bucket=" in f]) <= 16
    scan = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "bucket" in line and "PartitionFilters" in line]
    assert scan and "bucket" in scan[0].split("PartitionFilters")[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_successive_refreshes_equal_duckdb_and_repeat(spark, data_dir, folder):
    root, home = os.path.join(data_dir, folder), tempfile.mkdtemp(prefix="service-")
    found = jobs.successive_weekly_refreshes(spark, root, home)
    assert found.where("created_at is null or updated_at is null").count() == 0
    expected = duck(root).execute(Q.SUCCESSIVE_WEEKLY_REFRESHES_UNSTAMPED_SQL).fetchall()
    assert_same(found.drop("created_at", "updated_at"), expected, folder)
    events = ET.EventTable(spark, f"{home}/events").read().count()
    again = jobs.ingest_and_refresh(spark, root, dt.date(2026, 3, 12), home)
    assert_same(again.drop("created_at", "updated_at"), expected, f"{folder}, repeated")
    assert ET.EventTable(spark, f"{home}/events").read().count() == events


def test_import_keeps_text_numbers_and_times(spark):
    # Made-up events for the test.
    work = tempfile.mkdtemp(prefix="import-")
    lines = ['{"id":"1","ip":"","uri":" a\\"\\n\\r\\u2028é e\\u0301","amount":-9223372036854775808,"occurredAt":"2026-03-08T02:30:15.000001"}',
             '{"id":"2","durationSeconds":5,"other":[1]}']
    with open(f"{work}/a.json", "w", encoding="utf-8") as f:
        f.write("\n".join([*lines, lines[0]]))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = {r.id: r for r in jobs.import_events(spark, f"{work}/a.json", f"{work}/table").collect()}
        assert jobs.import_events(spark, f"{work}/a.json", f"{work}/table").count() == len(rows) == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (rows["1"].ip, rows["1"].uri, rows["1"].amount) == ("", ' a"\n\r é é', -2**63)
    assert rows["1"].occurred_at == dt.datetime(2026, 3, 8, 2, 30, 15, 1) and rows["2"].agg_date is None
    with open(f"{work}/b.json", "w") as f:
        f.write('{"id":"3","occurredAt":"yesterday"}')
    with pytest.raises(Exception, match="not a date-time"):
        read_index_export(spark, f"{work}/b.json").collect()


def test_import_into_a_new_table_keeps_no_second_copy(spark):
    # Made-up events for the test.
    work = tempfile.mkdtemp(prefix="import-")
    with open(f"{work}/a.json", "w") as f:
        f.write('{"id":"1","ip":"a"}\n{"id":"2","ip":"b"}\n{"id":"1","ip":"a"}')
    copies = lambda: {n for n in folder_names(spark, spark.sparkContext.getCheckpointDir()) if n.startswith("rdd-")}
    before = copies()
    assert jobs.import_events(spark, f"{work}/a.json", f"{work}/table").count() == 2
    assert copies() == before
    with open(f"{work}/b.json", "w") as f:
        f.write('{"id":"2","ip":"b"}\n{"id":"3","ip":"c"}')
    assert sorted(r.id for r in jobs.import_events(spark, f"{work}/b.json", f"{work}/table").collect()) == ["1", "2", "3"]
