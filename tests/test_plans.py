"""Physical plans: pruned scans, pushed filters, broadcast bot removal, no slow operators."""

import contextlib
import io
import os
import re

import pytest

from clicktide.plans import jobs

# Jobs whose result is read back from storage or produced by a stream.
STORED = {"replace_summary_days", "replace_hourly_days", "replace_click_days", "weekly_refresh",
          "weekly_refresh_traffic_table", "weekly_refresh_click_table", "backfill_all_days",
          "incremental_refresh_late_docs", "export_results_jdbc", "stream_ingest_docs",
          "stream_channel_summary", "stream_bot_detection", "stream_hourly_traffic", "stream_click_counts",
          "ingest_event_docs", "upsert_event_docs", "bot_ip_classifier"}
QUERY_JOBS = sorted(n for n in ("detect_bots exclude_bots heavy_viewer_ips heavy_buyer_ips bot_traffic_share "
                                "bot_threshold_sweep channel_summary channel_summary_with_bots channel_traffic "
                                "channel_purchases channel_engagement hourly_traffic click_counts weblog_view "
                                "events_of_type scan_events daily_kpis dense_hourly_traffic top_clicks "
                                "channel_series available_dates summary_for_day traffic_for_day clicks_for_day "
                                "dashboard fresh_daily_kpis top_clicks_from_events aggregate_events "
                                "decode_event_docs quarantine_bad_docs late_arrival_stats dedupe_events "
                                "event_quality_report result_drift page_dwell_by_uri purchasing_users_by_channel "
                                "session_funnel product_sales session_stats approx_heavy_ips "
                                "approx_daily_visitors approx_dwell_quantiles approx_top_targets label_consensus "
                                "bot_rule_vs_labels hourly_conversion bot_ip_history channel_week_over_week "
                                "session_entry_exit_pages channel_revenue_per_visitor").split())


def plan(df) -> str:
    """The formatted physical plan, which lists each scan's full pushed filters and schema."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_bot_detection_reads_three_columns_and_joins_nothing(spark, root):
    p = plan(jobs.detect_bots(spark, root))
    assert "Join" not in p
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert schemas and all(sorted(s.split(",")) == ["event_type:string", "ip:string", "occurred_at:timestamp_ntz"]
                           for s in schemas)


def test_summary_is_one_aggregate_after_a_broadcast_anti_join(spark, root):
    p = plan(jobs.channel_summary(spark, root))
    joins = {j for j in re.findall(r"\b([A-Z]\w*Join)\b", p) if j != "Join"}
    assert joins == {"BroadcastHashJoin"} and "LeftAnti" in p
    assert "SortMergeJoin" not in p


def test_date_range_reaches_the_scan(spark, root):
    p = plan(jobs.scan_events(spark, root))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", p).group(1)
    assert "GreaterThanOrEqual(occurred_at" in pushed and "LessThan(occurred_at" in pushed


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_no_slow_operators(spark, root, name):
    p = plan(getattr(jobs, name)(spark, root))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in p, (name, bad)
