"""Document jobs against DuckDB, given the decoded documents as a table."""

import os
import tempfile

import pytest

from clicktide.plans import duckdb_sql as Q
from clicktide.plans import jobs
from clicktide.sources import documents as S
from clicktide.sources.tables import read_table
from tests.compare import assert_same, duck

ACCEPTED = """CREATE VIEW accepted AS SELECT * FROM read_parquet('{path}')"""

INGESTED_SQL = """
SELECT user_id, session_id, ip, event_type, uri, target_id, amount, utm_medium, duration_seconds,
       date_trunc('second', occurred_at) AS occurred_at, CAST(date_trunc('second', occurred_at) AS DATE) AS agg_date
FROM accepted"""

UPSERTED_SQL = """
WITH firsts AS (SELECT * FROM accepted WHERE id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_seq) = 1)
SELECT user_id, session_id, ip, event_type, uri, target_id, amount, utm_medium, duration_seconds,
       date_trunc('second', occurred_at) AS occurred_at, CAST(date_trunc('second', occurred_at) AS DATE) AS agg_date
FROM firsts WHERE id NOT IN (SELECT id FROM web_events WHERE id IS NOT NULL)
UNION ALL
SELECT user_id, session_id, ip, event_type, uri, target_id, amount, utm_medium, duration_seconds,
       date_trunc('second', occurred_at), CAST(date_trunc('second', occurred_at) AS DATE)
FROM accepted WHERE id IS NULL"""

LATE_SQL = """
SELECT CAST(occurred_at AS DATE) AS agg_date, CAST(count(*) AS BIGINT) AS docs,
       CAST(count(*) FILTER (WHERE CAST(ingested_at AS DATE) > CAST(occurred_at AS DATE)) AS BIGINT) AS late_docs,
       CAST(max(date_diff('second', date_trunc('second', occurred_at), ingested_at)) AS BIGINT) AS max_delay_seconds,
       CAST(count(*) FILTER (WHERE ingested_at > CAST(CAST(occurred_at AS DATE) AS TIMESTAMP) + INTERVAL 7 DAY)
            AS BIGINT) AS beyond_week
FROM accepted WHERE occurred_at IS NOT NULL GROUP BY 1"""


def incremental_sql():
    """Channel summary over web_events plus the appended rows, on the touched days only."""
    cte = Q.CLEAN_EVENTS_CTE.replace(
        "FROM web_events WHERE occurred_at IS NOT NULL",
        "FROM (SELECT * FROM web_events UNION ALL SELECT id, user_id, session_id, ip, event_type, uri, target_id, "
        "amount, utm_medium, duration_seconds, date_trunc('second', occurred_at) FROM accepted) "
        "WHERE occurred_at IS NOT NULL")
    return f"""WITH {cte},
{Q.summary_sql("clean")},
touched AS (SELECT DISTINCT CAST(date_trunc('second', occurred_at) AS DATE) AS d FROM accepted
            WHERE occurred_at IS NOT NULL)
SELECT * FROM summary WHERE agg_date IN (SELECT d FROM touched)"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    decoded = S.decode(read_table(spark, root, "raw_event_docs"))
    path = os.path.join(tempfile.mkdtemp(prefix="accepted-"), "accepted.parquet")
    decoded.where("reason IS NULL").drop("body", "reason").write.parquet(path)
    con = duck(root)
    con.execute(ACCEPTED.format(path=path))
    return root, con


def test_ingest(spark, setup):
    root, con = setup
    assert_same(jobs.ingest_event_docs(spark, root).drop("id"), con.execute(INGESTED_SQL).fetchall(), "ingest")


def test_upsert(spark, setup):
    root, con = setup
    got = jobs.upsert_event_docs(spark, root)
    assert_same(got.drop("id"), con.execute(UPSERTED_SQL).fetchall(), "upsert")


def test_late_arrivals(spark, setup):
    root, con = setup
    assert_same(jobs.late_arrival_stats(spark, root), con.execute(LATE_SQL).fetchall(), "late")


def test_incremental_refresh(spark, setup):
    root, con = setup
    assert_same(jobs.incremental_refresh_late_docs(spark, root), con.execute(incremental_sql()).fetchall(),
                "incremental")
