"""Event-table audits, user activity and co-viewing against reference SQL (sf0.01)."""

import pytest

from adstream.plans import events, streams
from adstream.plans.sql import load
from tests.conftest import assert_same, data_dir

NOW = "TIMESTAMPTZ '2024-03-31 00:00:00+00'"

EXACT = ["archive_events_by_day", "duplicate_event_rows", "click_without_view",
         "view_to_click_latency", "suspicious_clickers", "view_spikes", "user_activity_summary",
         "user_sessions", "daily_active_users", "user_return_rate", "coview_pairs",
         "related_ads_top10", "heavy_hitter_ads"]


@pytest.mark.parametrize("name", EXACT)
def test_event_jobs_match_sql(spark, duck01, name):
    df = getattr(events, name)(spark, data_dir("sf0.01"))
    assert_same(df, duck01, load(name))


def test_quality_report_matches_sql(spark, duck01):
    df = events.event_quality_report(spark, data_dir("sf0.01"), as_of="2024-03-31 00:00:00")
    assert df.count() == 14
    assert_same(df, duck01, load("event_quality_report").replace("now()", NOW))


@pytest.mark.parametrize("name", ["stream_views_per_window", "stream_ctr_by_window"])
def test_window_streams_match_sql(spark, duck01, name):
    df = getattr(streams, name)(spark, data_dir("sf0.01"))
    assert_same(df, duck01, load(name))


def _within(df, con, sql, key, col, tol):
    got = {tuple(r[k] for k in key): r[col] for r in df.collect()}
    exp = {tuple(r[:len(key)]): r[len(key)] for r in con.execute(sql).fetchall()}
    norm = {}
    for k, v in exp.items():
        norm[tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") and x is not None
                   and getattr(x, "tzinfo", None) else x for x in k)] = v
    got = {tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") and getattr(x, "tzinfo", None)
                 else x for x in k): v for k, v in got.items()}
    assert set(got) == set(norm)
    for k, v in norm.items():
        assert abs(got[k] - v) <= tol * v, (k, got[k], v)


def test_approx_viewers_within_5_percent(spark, duck01):
    _within(events.approx_viewers_per_ad(spark, data_dir("sf0.01")), duck01,
            load("exact_viewers_per_ad"), ["ad_id"], "viewers_approx", 0.05)


def test_approx_daily_users_within_2_percent(spark, duck01):
    _within(events.approx_daily_active_users(spark, data_dir("sf0.01")), duck01,
            load("exact_daily_active_users"), ["event_date"], "users_approx", 0.02)


def test_stream_active_users_within_5_percent(spark, duck01):
    _within(streams.stream_active_users_hourly(spark, data_dir("sf0.01")), duck01,
            load("exact_active_users_hourly"), ["hour"], "users_approx", 0.05)


def test_coview_clusters_match_sql(spark, duck01):
    df = events.coview_clusters(spark, data_dir("sf0.01"))
    assert df.count() > 0
    assert_same(df, duck01, load("coview_clusters"))


def test_uuid_case_variants_match_sql(spark, duck01):
    df = events.uuid_case_variants(spark, data_dir("sf0.01"))
    assert df.count() > 0
    assert_same(df, duck01, load("uuid_case_variants"))
