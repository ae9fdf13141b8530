"""Document decoding against a plain-Python decoder, plus ingest and upsert behaviour."""

import datetime as dt
import json
import os
import re
import tempfile

import pytest

from clicktide.operators import quality as Q
from clicktide.sources import documents as S
from clicktide.sources import event_table as ET
from clicktide.sources.tables import read_table

STRINGS = {"id": "id", "userId": "user_id", "sessionId": "session_id", "ip": "ip", "eventType": "event_type",
           "uri": "uri", "targetId": "target_id", "utmMedium": "utm_medium"}
INTS = {"amount": "amount", "durationSeconds": "duration_seconds"}
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?\Z")


def py_time(text):
    m = ISO.match(text)
    if not m or (m.group(3) and not m.group(2)):
        return None
    base = m.group(1) + (m.group(2) or ":00")
    frac = (m.group(3) or "")[1:7].ljust(6, "0") if m.group(3) else "000000"
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return t.replace(microsecond=int(frac))


def py_decode(body):
    """(reason, fields) as the decoding rules state them."""
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    t = doc.get("occurredAt")
    occurred = None
    if t is not None:
        occurred = py_time(t) if isinstance(t, str) else None
        if occurred is None:
            return "bad_time", None
    for k in STRINGS:
        if doc.get(k) is not None and not isinstance(doc[k], str):
            return "bad_type", None
    for k in INTS:
        v = doc.get(k)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -2**63 <= v < 2**63):
            return "bad_type", None
    fields = {c: doc.get(k) for k, c in {**STRINGS, **INTS}.items()}
    fields["occurred_at"] = occurred
    return None, fields


# Made-up documents for the test, covering each rule.
EDGE_BODIES = [
    '{"id": "a", "eventType": "CLICK", "occurredAt": "2026-03-01T03:51"}',
    '{"id": "b", "occurredAt": "2026-03-01T03:51:36.832478+09:00", "amount": 5}',
    '{"id": "c", "occurredAt": "2026-03-01T03:51:36.1234567"}',
    '{"id": "d", "occurredAt": "2026-02-30T00:00:00"}',
    '{"id": "e", "occurredAt": "not-a-time 2026-03-01T00:00:00"}',
    '{"id": "f", "amount": "x"}',
    '{"id": "g", "amount": 5.5}',
    '{"id": "h", "userId": 12}',
    '{"id": "i", "utmMedium": "\\uac80\\uc0c9\\uad11\\uace0", "extra": {"nested": [1, 2]}}',
    '{"id": "j", "occurredAt": null, "amount": null}',
    '{"id": "k", "occurredAt": 1700000000}',
    '{"id": "n", "occurredAt": "2026-03-01T00:00:00\\n"}',
    '{"id": "a"} x',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"}, {"id": "b"}',
    '{"id": "a"}]',
    '[1, 2]',
    '',
    '{"id": "l", "userId": "u"',
    '{"id": "m", "occurredAt": "2026-03-01 03:51:00"}',
    '{"id": "n", "durationSeconds": 99999999999999999999}',
]


def decoded_rows(spark, bodies):
    raw = spark.createDataFrame([(i, 0, dt.datetime(2026, 3, 1), b) for i, b in enumerate(bodies)],
                                "doc_seq long, batch_id long, ingested_at timestamp_ntz, body string")
    return {r["doc_seq"]: r for r in S.decode(raw).collect()}


def check(spark, bodies):
    got = decoded_rows(spark, bodies)
    for seq, body in enumerate(bodies):
        reason, fields = py_decode(body)
        assert got[seq]["reason"] == reason, body
        if fields:
            for col, value in fields.items():
                assert got[seq][col] == value, (body, col)


def test_edge_documents(spark):
    check(spark, EDGE_BODIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_project_documents(spark, data_dir, folder):
    raw = read_table(spark, os.path.join(data_dir, folder), "raw_event_docs")
    bodies = [r["body"] for r in raw.orderBy("doc_seq").collect()]
    check(spark, bodies)


def test_strict_mode_fails_and_quarantine_partitions(spark):
    raw = spark.createDataFrame([(i, 0, dt.datetime(2026, 3, 1), b) for i, b in enumerate(EDGE_BODIES)],
                                "doc_seq long, batch_id long, ingested_at timestamp_ntz, body string")
    with pytest.raises(S.RejectedDocuments):
        S.decode_event_docs(raw, mode="strict")
    q = tempfile.mkdtemp(prefix="quarantine-")
    ok = S.decode_event_docs(raw, mode="quarantine", quarantine_path=q)
    bad = spark.read.parquet(q)
    assert ok.count() + bad.count() == len(EDGE_BODIES)
    assert {r["doc_seq"] for r in ok.collect()}.isdisjoint({r["doc_seq"] for r in bad.collect()})


def test_ingest_and_upsert(spark):
    # Made-up documents for the test.
    bodies = ['{"id": "a1", "occurredAt": "2026-03-01T01:00:00.9"}',
              '{"userId": "u", "occurredAt": "2026-03-01T02:00:00"}',
              '{"id": "a1", "occurredAt": "2026-03-01T01:00:00"}',
              '{"id": "known", "occurredAt": "2026-03-01T03:00:00"}']
    raw = spark.createDataFrame([(i, 0, dt.datetime(2026, 3, 1), b) for i, b in enumerate(bodies)],
                                "doc_seq long, batch_id long, ingested_at timestamp_ntz, body string")
    rows = S.accepted(S.decode(raw))
    table = ET.EventTable(spark, tempfile.mkdtemp(prefix="events-"))
    seed = ET.ingest(rows.where("id = 'known'"), table)
    assert seed.count() == 1
    first = ET.upsert(rows, table).collect()
    ids = sorted(r["id"] for r in first)
    assert len(first) == 2 and "a1" in ids and "known" not in ids
    assert all(r["occurred_at"].microsecond == 0 for r in first)
    second = ET.upsert(rows, table).collect()
    assert [r["id"] for r in second if r["id"] == "a1"] == []
    assert len(second) == 1
    stored = table.read()
    assert stored.count() == 4


def test_late_arrival_stats(spark):
    # Made-up decoded documents for the test.
    docs = spark.createDataFrame([
        (dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 10, 0, 0, 500000), dt.datetime(2026, 3, 1, 11, 0)),
        (dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 23, 0), dt.datetime(2026, 3, 9, 0, 0, 1)),
        (dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 12, 0), dt.datetime(2026, 3, 2, 11, 0)),
    ], "agg_date date, occurred_at timestamp_ntz, ingested_at timestamp_ntz")
    got = {r["agg_date"]: tuple(r)[1:] for r in Q.late_arrival_stats(docs).collect()}
    assert got[dt.date(2026, 3, 1)] == (2, 1, 7 * 86400 + 3600 + 1, 1)
    assert got[dt.date(2026, 3, 2)] == (1, 0, -3600, 0)
