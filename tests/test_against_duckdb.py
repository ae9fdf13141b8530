"""Each job equals its DuckDB statement on the sf0.01 tables and on the odd-rows tables."""

import os

import pytest

from clicktide.plans import duckdb_sql as Q
from clicktide.plans import jobs
from tests.compare import assert_same, duck

CASES = {
    "detect_bots": (jobs.detect_bots, Q.DETECT_BOTS_SQL),
    "exclude_bots": (jobs.exclude_bots, Q.EXCLUDE_BOTS_SQL),
    "heavy_viewer_ips": (jobs.heavy_viewer_ips, Q.HEAVY_VIEWER_IPS_SQL),
    "heavy_buyer_ips": (jobs.heavy_buyer_ips, Q.HEAVY_BUYER_IPS_SQL),
    "bot_traffic_share": (jobs.bot_traffic_share, Q.BOT_TRAFFIC_SHARE_SQL),
    "bot_threshold_sweep": (jobs.bot_threshold_sweep, Q.BOT_THRESHOLD_SWEEP_SQL),
    "channel_summary": (jobs.channel_summary, Q.CHANNEL_SUMMARY_SQL),
    "channel_summary_with_bots": (jobs.channel_summary_with_bots, Q.CHANNEL_SUMMARY_WITH_BOTS_SQL),
    "channel_traffic": (jobs.channel_traffic, Q.CHANNEL_TRAFFIC_SQL),
    "channel_purchases": (jobs.channel_purchases, Q.CHANNEL_PURCHASES_SQL),
    "channel_engagement": (jobs.channel_engagement, Q.CHANNEL_ENGAGEMENT_SQL),
    "hourly_traffic": (jobs.hourly_traffic, Q.HOURLY_TRAFFIC_SQL),
    "click_counts": (jobs.click_counts, Q.CLICK_COUNTS_SQL),
    "weblog_view": (jobs.weblog_view, Q.WEBLOG_VIEW_SQL),
    "events_of_type": (jobs.events_of_type, Q.EVENTS_OF_TYPE_SQL),
    "scan_events": (jobs.scan_events, Q.SCAN_EVENTS_SQL),
    "daily_kpis": (jobs.daily_kpis, Q.DAILY_KPIS_SQL),
    "fresh_daily_kpis": (jobs.fresh_daily_kpis, Q.FRESH_DAILY_KPIS_SQL),
    "dense_hourly_traffic": (jobs.dense_hourly_traffic, Q.DENSE_HOURLY_TRAFFIC_SQL),
    "top_clicks": (jobs.top_clicks, Q.TOP_CLICKS_SQL),
    "top_clicks_from_events": (jobs.top_clicks_from_events, Q.TOP_CLICKS_FROM_EVENTS_SQL),
    "channel_series": (jobs.channel_series, Q.CHANNEL_SERIES_SQL),
    "available_dates": (jobs.available_dates, Q.AVAILABLE_DATES_SQL),
    "summary_for_day": (jobs.summary_for_day, Q.SUMMARY_FOR_DAY_SQL),
    "traffic_for_day": (jobs.traffic_for_day, Q.TRAFFIC_FOR_DAY_SQL),
    "clicks_for_day": (jobs.clicks_for_day, Q.CLICKS_FOR_DAY_SQL),
    "page_dwell_by_uri": (jobs.page_dwell_by_uri, Q.PAGE_DWELL_BY_URI_SQL),
    "page_flow_transitions": (jobs.page_flow_transitions, Q.PAGE_FLOW_TRANSITIONS_SQL),
    "purchasing_users_by_channel": (jobs.purchasing_users_by_channel, Q.PURCHASING_USERS_BY_CHANNEL_SQL),
    "session_funnel": (jobs.session_funnel, Q.SESSION_FUNNEL_SQL),
    "product_sales": (jobs.product_sales, Q.PRODUCT_SALES_SQL),
    "session_stats": (jobs.session_stats, Q.SESSION_STATS_SQL),
    "dedupe_events": (jobs.dedupe_events, Q.DEDUPE_EVENTS_SQL),
    "event_quality_report": (jobs.event_quality_report, Q.EVENT_QUALITY_REPORT_SQL),
    "result_drift": (jobs.result_drift, Q.RESULT_DRIFT_SQL),
    "label_consensus": (jobs.label_consensus, Q.LABEL_CONSENSUS_SQL),
    "bot_rule_vs_labels": (jobs.bot_rule_vs_labels, Q.BOT_RULE_VS_LABELS_SQL),
    "aggregate_events": (jobs.aggregate_events, Q.AGGREGATE_EVENTS_SQL),
    "replace_hourly_days": (jobs.replace_hourly_days, Q.REPLACE_HOURLY_DAYS_SQL),
    "weekly_refresh_traffic_table": (jobs.weekly_refresh_traffic_table, Q.WEEKLY_REFRESH_TRAFFIC_TABLE_SQL),
    "decode_event_docs": (jobs.decode_event_docs, Q.DECODE_EVENT_DOCS_SQL),
    "quarantine_bad_docs": (jobs.quarantine_bad_docs, Q.QUARANTINE_BAD_DOCS_SQL),
    "late_arrival_stats": (jobs.late_arrival_stats, Q.LATE_ARRIVAL_STATS_SQL),
    "incremental_refresh_late_docs": (jobs.incremental_refresh_late_docs, Q.INCREMENTAL_REFRESH_LATE_DOCS_SQL),
    "stream_channel_summary": (jobs.stream_channel_summary, Q.STREAM_CHANNEL_SUMMARY_SQL),
    "stream_bot_detection": (jobs.stream_bot_detection, Q.STREAM_BOT_DETECTION_SQL),
    "stream_click_counts": (jobs.stream_click_counts, Q.STREAM_CLICK_COUNTS_SQL),
    "stream_hourly_traffic": (jobs.stream_hourly_traffic, Q.STREAM_HOURLY_TRAFFIC_SQL),
    "hourly_conversion": (jobs.hourly_conversion, Q.HOURLY_CONVERSION_SQL),
    "bot_ip_history": (jobs.bot_ip_history, Q.BOT_IP_HISTORY_SQL),
    "channel_week_over_week": (jobs.channel_week_over_week, Q.CHANNEL_WEEK_OVER_WEEK_SQL),
    "session_entry_exit_pages": (jobs.session_entry_exit_pages, Q.SESSION_ENTRY_EXIT_PAGES_SQL),
    "burst_ips": (jobs.burst_ips, Q.BURST_IPS_SQL),
    "purchase_attribution": (jobs.purchase_attribution, Q.PURCHASE_ATTRIBUTION_SQL),
    "channel_retention": (jobs.channel_retention, Q.CHANNEL_RETENTION_SQL),
    "product_interest": (jobs.product_interest, Q.PRODUCT_INTEREST_SQL),
    "refresh_audit": (jobs.refresh_audit, Q.REFRESH_AUDIT_SQL),
    "dashboard_pages": (jobs.dashboard_pages, Q.DASHBOARD_PAGES_SQL),
    "channel_revenue_per_visitor": (jobs.channel_revenue_per_visitor, Q.CHANNEL_REVENUE_PER_VISITOR_SQL),
}

# Queries whose row order is part of the result.
ORDERED = {"available_dates", "clicks_for_day"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    expected = duck(root).execute(sql).fetchall()
    got = job(spark, root)
    assert_same(got, expected, f"{name}@{folder}")
    if name in ORDERED:
        assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected]
