"""Runnable jobs: each takes a SparkSession and a warehouse folder.

The folder holds the project's tables as Parquet (``web_events``,
``raw_event_docs``, ``saved_channel_summary``, ``saved_hourly_traffic``,
``saved_click_counts``, ``refresh_runs``, ``bot_labels``). Each job reads what it needs, runs
the library's operators with the standard parameters and returns a DataFrame.
Jobs that store results write below the session's checkpoint folder and return
what they read back.
"""

from __future__ import annotations

import datetime as _dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.config import DEFAULT, PAGE_LEAVE, PURCHASE
from clicktide.operators import approx as A
from clicktide.operators import behaviour as BH
from clicktide.operators import bots as B
from clicktide.operators import classifier as C
from clicktide.operators import labels as LB
from clicktide.operators import quality as Q
from clicktide.operators import reports as P
from clicktide.operators import rollups as R
from clicktide.operators import visitors as V
from clicktide.plans import pipeline as PL
from clicktide.schema import SUMMARY_COLUMNS
from clicktide.sources import documents as S
from clicktide.sources import event_table as ET
from clicktide.sources import events as E
from clicktide.sources.index_export import read_index_export
from clicktide.sources.jdbc import JdbcResults
from clicktide.sources.store import RESULT_COLUMNS, ResultStore
from clicktide.sources.tables import read_table, table_path, web_events
from clicktide.streaming import ingest as SI
from clicktide.streaming import rollups as SR
from clicktide.workspace import new_work_dir


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return B.clean_events(web_events(spark, root), DEFAULT)


# --- bots -----------------------------------------------------------------

def detect_bots(spark: SparkSession, root: str) -> DataFrame:
    """IPs reaching 1000 page views and 50 purchases on the same day."""
    return B.detect_bots(web_events(spark, root))


def exclude_bots(spark: SparkSession, root: str) -> DataFrame:
    """All events except those of the day's bot IPs (and NULL IPs on bot days)."""
    return _clean(spark, root)


def heavy_viewer_ips(spark: SparkSession, root: str) -> DataFrame:
    """IP-days with at least 1000 page views."""
    return B.heavy_viewer_ips(web_events(spark, root), DEFAULT.min_page_views)


def heavy_buyer_ips(spark: SparkSession, root: str) -> DataFrame:
    """IP-days with at least 50 purchases."""
    return B.heavy_buyer_ips(web_events(spark, root), DEFAULT.min_purchases)


def bot_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the rows bot removal takes away and their share."""
    return B.bot_traffic_share(web_events(spark, root))


def bot_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Bot IP-days and rows under a 4 x 4 grid of thresholds."""
    return B.bot_threshold_sweep(web_events(spark, root))


# --- rollups --------------------------------------------------------------

def channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-channel summary over clean events."""
    return R.channel_summary(_clean(spark, root))


def channel_summary_with_bots(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-channel summary with bots kept, for comparison."""
    return R.channel_summary_with_bots(web_events(spark, root))


def channel_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Clean events of every type per day and channel."""
    return R.channel_traffic(_clean(spark, root))


def channel_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchase count, sum and raw mean amount per day and channel."""
    return R.channel_purchases(_clean(spark, root))


def channel_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Raw mean dwell time and bounces per day and channel."""
    return R.channel_engagement(_clean(spark, root))


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Clean events per day and hour."""
    return R.hourly_traffic(_clean(spark, root))


def click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean clicks per day, channel and target."""
    return R.click_counts(_clean(spark, root))


# --- event scans ----------------------------------------------------------

def weblog_view(spark: SparkSession, root: str) -> DataFrame:
    """All events with the channel default, registered as the view weblog."""
    E.weblog_view(web_events(spark, root), "weblog")
    return spark.table("weblog")


def events_of_type(spark: SparkSession, root: str) -> DataFrame:
    """Purchase and page-leave events, by exact type."""
    return E.events_of_type(web_events(spark, root), PURCHASE, PAGE_LEAVE)


def scan_events(spark: SparkSession, root: str) -> DataFrame:
    """Events from 2026-02-10 up to, not including, 2026-02-17."""
    return E.scan_events(web_events(spark, root), _dt.date(2026, 2, 10), _dt.date(2026, 2, 17))


# --- dashboard reads over the saved tables --------------------------------

def _saved(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _saved_summary(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, root, "saved_channel_summary").drop("id")


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per stored day."""
    return P.daily_kpis(_saved_summary(spark, root))


def dense_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Stored hourly traffic expanded to 24 hours per day."""
    return P.dense_hourly_traffic(_saved(spark, root, "saved_hourly_traffic"), order_by="id")


def top_clicks(spark: SparkSession, root: str) -> DataFrame:
    """The ten most clicked pairs of each stored day."""
    return P.top_clicks(_saved(spark, root, "saved_click_counts").drop("id", "created_at"), DEFAULT.top_k)


def channel_series(spark: SparkSession, root: str) -> DataFrame:
    """Per stored row, the four chart series with display defaults."""
    return P.channel_series(_saved_summary(spark, root))


def available_dates(spark: SparkSession, root: str) -> DataFrame:
    """The newest 30 summarised dates, newest first."""
    return P.available_dates(_saved_summary(spark, root), DEFAULT.date_limit)


def summary_for_day(spark: SparkSession, root: str) -> DataFrame:
    """Stored channel summary rows of 2026-02-14."""
    return P.summary_for_day(_saved_summary(spark, root), _dt.date(2026, 2, 14))


def traffic_for_day(spark: SparkSession, root: str) -> DataFrame:
    """Stored hourly rows of 2026-02-10 by ascending hour."""
    return P.traffic_for_day(_saved(spark, root, "saved_hourly_traffic"), _dt.date(2026, 2, 10))


def clicks_for_day(spark: SparkSession, root: str) -> DataFrame:
    """Stored click rows of 2026-02-14, most clicked first."""
    return P.clicks_for_day(_saved(spark, root, "saved_click_counts"), _dt.date(2026, 2, 14))


def dashboard(spark: SparkSession, root: str, day: _dt.date | None = None) -> DataFrame:
    """A stored day's channel rows, hourly traffic and clicks in one row; by default the newest day's."""
    return P.dashboard(_saved_summary(spark, root), _saved(spark, root, "saved_hourly_traffic"),
                       _saved(spark, root, "saved_click_counts"), day=day)


def dashboard_pages(spark: SparkSession, root: str, day: _dt.date | None = None) -> DataFrame:
    """Everything the dashboard page shows, for a stored day or for all of them."""
    return P.dashboard_pages(*[_saved(spark, root, SAVED_TABLES[t]) for t in ("channel_summary", "hourly_traffic", "click_counts")], day=day)


def refresh_audit(spark: SparkSession, root: str) -> DataFrame:
    """When each stored day was last written in each result table, and by which refresh."""
    return P.refresh_audit(*[_saved(spark, root, SAVED_TABLES[t]) for t in ("channel_summary", "hourly_traffic", "click_counts")],
                           _saved(spark, root, "refresh_runs"))


def fresh_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline daily figures straight from events."""
    return P.daily_kpis(R.channel_summary(_clean(spark, root)))


def top_clicks_from_events(spark: SparkSession, root: str) -> DataFrame:
    """The ten most clicked pairs of each day straight from events."""
    return P.top_clicks(R.click_counts(_clean(spark, root)), DEFAULT.top_k)


# --- stored results: replace days, refresh, backfill ----------------------

SAVED_TABLES = {"channel_summary": "saved_channel_summary", "hourly_traffic": "saved_hourly_traffic",
                "click_counts": "saved_click_counts"}


def seeded_store(spark: SparkSession, root: str, tables=tuple(SAVED_TABLES), path: str | None = None) -> ResultStore:
    """A result store holding the saved tables' rows, at path or in a fresh folder below the checkpoint folder."""
    store = ResultStore(spark, path or new_work_dir(spark, "store"))
    # Independent tables: submit the copies as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda t: store.load(t, _saved(spark, root, SAVED_TABLES[t]).drop("id")), tables))
    return store


def _replace(spark: SparkSession, root: str, table: str, days: list[_dt.date]) -> DataFrame:
    store = seeded_store(spark, root, (table,))
    rolled = R.daily_rollups(B.clean_events(E.events_on_days(web_events(spark, root), days)),
                             DEFAULT, materialized=True)
    rows = {"channel_summary": rolled.summary, "hourly_traffic": rolled.hourly,
            "click_counts": rolled.clicks}[table]
    store.replace_days(table, rows, days)
    return store.read(table)


def replace_summary_days(spark: SparkSession, root: str) -> DataFrame:
    """Stored channel summary after replacing 2026-01-12, 2026-02-14 and 2026-02-15."""
    days = [_dt.date(2026, 1, 12), _dt.date(2026, 2, 14), _dt.date(2026, 2, 15)]
    return _replace(spark, root, "channel_summary", days)


def replace_hourly_days(spark: SparkSession, root: str) -> DataFrame:
    """Stored hourly traffic after replacing 2026-02-10 and 2026-02-14."""
    days = [_dt.date(2026, 2, 10), _dt.date(2026, 2, 14)]
    return _replace(spark, root, "hourly_traffic", days)


def replace_click_days(spark: SparkSession, root: str) -> DataFrame:
    """Stored click counts after replacing 2026-01-12, 2026-02-14 and 2026-02-15."""
    days = [_dt.date(2026, 1, 12), _dt.date(2026, 2, 14), _dt.date(2026, 2, 15)]
    return _replace(spark, root, "click_counts", days)


WEEKLY_AS_OF = _dt.date(2026, 2, 20)


def _weekly(spark: SparkSession, root: str, as_of: _dt.date = WEEKLY_AS_OF, store: str | None = None) -> ResultStore:
    results = ResultStore(spark, store) if store else seeded_store(spark, root)
    PL.refresh_window(web_events(spark, root), results, as_of, DEFAULT)
    return results


def weekly_refresh(spark: SparkSession, root: str, as_of: _dt.date = WEEKLY_AS_OF, store: str | None = None) -> DataFrame:
    """Stored channel summary after refreshing the seven days before as_of.

    store is the folder of a lasting result store; without it, a new one is
    filled with the saved results first.
    """
    return _weekly(spark, root, as_of, store).read("channel_summary")


def weekly_refresh_traffic_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored hourly traffic after the weekly refresh with as_of 2026-02-20."""
    return _weekly(spark, root).read("hourly_traffic")


def weekly_refresh_click_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored click counts after the weekly refresh with as_of 2026-02-20."""
    return _weekly(spark, root).read("click_counts")


def backfill_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Stored channel summary after recomputing every day that has events."""
    store = seeded_store(spark, root)
    PL.backfill(web_events(spark, root), store, DEFAULT)
    return store.read("channel_summary")


def aggregate_events(spark: SparkSession, root: str) -> DataFrame:
    """Per-day sizes tying bots, clean events and the three rollups together."""
    return PL.aggregate_events(web_events(spark, root), DEFAULT).day_sizes


# --- documents: decode, ingest, upsert, incremental refresh ---------------

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_event_docs")


def decode_event_docs(spark: SparkSession, root: str) -> DataFrame:
    """Accepted documents as typed event rows; rejected ones go to a quarantine."""
    quarantine = new_work_dir(spark, "quarantine")
    return S.decode_event_docs(_raw(spark, root), mode="quarantine", quarantine_path=quarantine)


def quarantine_bad_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents that fail decoding, with their reason code."""
    return S.rejected(S.decode(_raw(spark, root)))


def _event_table(spark: SparkSession, root: str, path: str | None = None) -> ET.EventTable:
    return ET.EventTable(spark, path or new_work_dir(spark, "events"), base_paths=(table_path(root, "web_events"),))


def ingest_event_docs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Decode the incoming documents and append them to the event table; the appended rows.

    store is the folder of a lasting event table, here as in upsert_event_docs.
    """
    return ET.ingest_documents(_raw(spark, root), _event_table(spark, root, store))


def upsert_event_docs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the incoming documents into the event table by id; the appended rows."""
    rows = S.accepted(S.decode(_raw(spark, root)))
    return ET.upsert(rows, _event_table(spark, root, store), DEFAULT.broadcast_max_rows)


def import_events(spark: SparkSession, location: str | None, store: str, format: str = "json", **options: str) -> DataFrame:
    """Load an export of events into the event table at store, each id once; the whole table."""
    table = ET.EventTable(spark, store)
    ET.import_events(read_index_export(spark, location, format, **options), table)
    return table.read()


def incremental_refresh_late_docs(spark: SparkSession, root: str) -> DataFrame:
    """Append a document batch, then recompute and store only the days it touches."""
    table = _event_table(spark, root)
    store = seeded_store(spark, root)
    appended = ET.ingest_documents(_raw(spark, root), table)
    days = PL.refresh_touched_days(table.read(), appended, store, DEFAULT)
    return (store.read("channel_summary").where(F.col("agg_date").isin(*days)).select(*SUMMARY_COLUMNS)
            if days else store.read("channel_summary").limit(0).select(*SUMMARY_COLUMNS))


def ingest_and_refresh(spark: SparkSession, root: str, as_of: _dt.date = WEEKLY_AS_OF, store: str | None = None) -> DataFrame:
    """Append the documents that arrived before as_of, refresh the week before it; the stored channel summary.

    store is the folder of a lasting service: its event table and its results,
    which begin with the saved ones. Run it week after week with the same store.
    """
    home = store or new_work_dir(spark, "service")
    results = ResultStore(spark, os.path.join(home, "results"))
    if not results.stored_days("channel_summary"):
        seeded_store(spark, root, path=results.root)
    PL.ingest_and_refresh(_raw(spark, root), _event_table(spark, root, os.path.join(home, "events")), results, as_of, DEFAULT)
    return results.read("channel_summary")


def successive_weekly_refreshes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored channel summary after the turns of 2026-02-26, 2026-03-05 and 2026-03-12 on one store."""
    home = store or new_work_dir(spark, "service")
    for as_of in (_dt.date(2026, 2, 26), _dt.date(2026, 3, 5), _dt.date(2026, 3, 12)):
        summary = ingest_and_refresh(spark, root, as_of, home)
    return summary


def late_arrival_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, how many documents arrived late and how late."""
    decoded = S.decode(_raw(spark, root)).where(F.col("reason").isNull())
    return Q.late_arrival_stats(decoded)


# --- quality and reconciliation -------------------------------------------

def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event document id."""
    return Q.dedupe_events(web_events(spark, root))


def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day, counts of rows breaking the event schema's expectations."""
    return Q.event_quality_report(web_events(spark, root))


def result_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored channel totals against totals recomputed from events."""
    return Q.result_drift(_saved_summary(spark, root), R.channel_summary(_clean(spark, root)))


# --- behaviour ------------------------------------------------------------

def page_dwell_by_uri(spark: SparkSession, root: str) -> DataFrame:
    """Dwell time and bounces per day and page."""
    return BH.page_dwell_by_uri(_clean(spark, root))


def page_flow_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Page-to-page moves within sessions."""
    return BH.page_flow_transitions(_clean(spark, root))


def purchasing_users_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per day and channel."""
    return BH.purchasing_users_by_channel(_clean(spark, root))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that viewed, clicked and purchased per day and channel."""
    return BH.session_funnel(_clean(spark, root))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue per day and product."""
    return BH.product_sales(_clean(spark, root))


def session_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row per session."""
    return BH.session_stats(_clean(spark, root))


# --- approximate summaries ------------------------------------------------

def approx_heavy_ips(spark: SparkSession, root: str) -> DataFrame:
    """IPs with very many page views per day."""
    return A.approx_heavy_ips(web_events(spark, root), DEFAULT.min_page_views)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per day and channel."""
    return A.approx_daily_visitors(_clean(spark, root))


def approx_dwell_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Dwell-time quantiles per day and channel."""
    return A.approx_dwell_quantiles(_clean(spark, root))


def approx_top_targets(spark: SparkSession, root: str) -> DataFrame:
    """The most clicked targets per day."""
    return A.approx_top_targets(_clean(spark, root), DEFAULT.top_k)


# --- reviewer labels ------------------------------------------------------

def label_consensus(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per IP and day from reviewer labels."""
    return LB.label_consensus(read_table(spark, root, "bot_labels"))


def bot_rule_vs_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per day, agreement of the bot rule with reviewer verdicts."""
    consensus = LB.label_consensus(read_table(spark, root, "bot_labels"))
    return LB.bot_rule_vs_labels(consensus, B.detect_bots(web_events(spark, root)))


def bot_ip_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A learned bot score for every IP-day, trained on reviewer verdicts; the model is kept."""
    consensus = LB.label_consensus(read_table(spark, root, "bot_labels"))
    model_path = new_work_dir(spark, "bot-model")
    return C.train_and_score(web_events(spark, root), consensus, model_path)


# --- streaming ------------------------------------------------------------

def _doc_source(root: str) -> str:
    """The raw document table as a streaming file source (a folder or a one-file glob)."""
    path = table_path(root, "raw_event_docs")
    return path.replace("raw_event_docs.parquet", "raw_event_docs*.parquet") if path.endswith(".parquet") else path


def stream_ingest_docs(spark: SparkSession, root: str) -> DataFrame:
    """Stream the documents into a fresh event table until caught up; the appended rows."""
    work = new_work_dir(spark, "stream-ingest")
    docs = SI.document_stream(spark, _doc_source(root))
    events = os.path.join(work, "events")
    SI.run_until_caught_up(SI.start_ingest(docs, events, os.path.join(work, "quarantine"),
                                           os.path.join(work, "checkpoints")))
    return ET.EventTable(spark, events).read()


def _stream_rollup(spark: SparkSession, root: str, table: str) -> DataFrame:
    work = new_work_dir(spark, f"stream-{table}")
    store = ResultStore(spark, os.path.join(work, "store"))
    docs = SI.document_stream(spark, _doc_source(root))
    q = SR.start_rollup(docs, table, os.path.join(work, "partials"), store, os.path.join(work, "checkpoint"))
    SI.run_until_caught_up([q])
    return store.read(table).select(*RESULT_COLUMNS[table])


def stream_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily channel summary kept current by a document stream."""
    return _stream_rollup(spark, root, "channel_summary")


def stream_bot_detection(spark: SparkSession, root: str) -> DataFrame:
    """Bot IPs per day flagged by a document stream."""
    return _stream_rollup(spark, root, "bots")


def stream_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Clean hourly traffic from a document stream, accepting documents up to a week late."""
    return _stream_rollup(spark, root, "hourly_traffic")


def stream_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily click counts kept current by a document stream."""
    return _stream_rollup(spark, root, "click_counts")


# --- relational export ----------------------------------------------------

def export_results_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """The weekly refresh written to an in-process database; its channel summary read back.

    The database is an in-memory Derby instance inside the Spark driver, so it
    is visible only to this process (local mode); point ``JdbcResults`` at a
    database server to run the same export on a cluster.
    """
    url = f"jdbc:derby:memory:{os.path.basename(new_work_dir(spark, 'results'))};create=true"
    db = JdbcResults(spark, url, driver="org.apache.derby.jdbc.EmbeddedDriver")
    db.create_tables()
    for table, saved in SAVED_TABLES.items():
        db.append(table, _saved(spark, root, saved).drop("id"))
    start = WEEKLY_AS_OF - _dt.timedelta(days=DEFAULT.refresh_days)
    results = PL.aggregate_events(E.scan_events(web_events(spark, root), start, WEEKLY_AS_OF), DEFAULT)
    db.replace_days(results.tables(), PL.days_with_events(results))
    return db.read("channel_summary")


# --- further analyses -----------------------------------------------------

def hourly_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Clean events, purchases and conversion per day and hour."""
    return BH.hourly_conversion(_clean(spark, root))


def bot_ip_history(spark: SparkSession, root: str) -> DataFrame:
    """Per address ever flagged as a bot: its flagged days and removed rows."""
    return B.bot_ip_history(web_events(spark, root))


def channel_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Stored weekly channel totals against the week before."""
    return P.channel_week_over_week(_saved_summary(spark, root))


def session_entry_exit_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages where clean sessions start and end, per day."""
    return BH.session_entry_exit_pages(_clean(spark, root))


def channel_revenue_per_visitor(spark: SparkSession, root: str) -> DataFrame:
    """Clean revenue per distinct visitor, per day and channel."""
    return BH.channel_revenue_per_visitor(_clean(spark, root))


# --- visitors and addresses through time ------------------------------------

def burst_ips(spark: SparkSession, root: str) -> DataFrame:
    """Addresses with 30 page views or more within 60 seconds, per day."""
    return V.burst_ips(web_events(spark, root))


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchases credited to the channel that last brought the visitor within 7 days."""
    return V.purchase_attribution(_clean(spark, root))


def channel_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's and channel's visitors who return within 7 days."""
    return V.channel_retention(_clean(spark, root))


def product_interest(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that viewed, bought, and did both, per product."""
    return V.product_interest(_clean(spark, root))
