"""Audits and behaviour reports over the stored view and click tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstream.operators import events as E
from adstream.operators import sketches as K
from adstream.operators import users as U
from adstream.operators import coview as V
from adstream.plans._io import output_folder
from adstream.sources import tables as T
from adstream.sources.sinks import write_partitioned


def _tables(spark, tables_dir):
    return T.ad_views(spark, tables_dir), T.ad_clicks(spark, tables_dir)


def archive_events_by_day(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Copy both tables into one archive partitioned by kind and UTC date.

    Partitions are overwritten dynamically, so a rerun over the same input
    replaces what it wrote and never duplicates rows.
    """
    views, clicks = _tables(spark, tables_dir)
    path = output_folder(spark, "archive_events_by_day", output_dir) + "/archive"
    write_partitioned(E.archive_rows(views, clicks), path, ["kind", "event_date"])
    return spark.read.parquet(path).select("kind", "event_date", *E.EVENT_COLUMNS)


def event_quality_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Counts of nulls, duplicates, future and pre-2000 times and upper-case tokens in both
    event tables.
    """
    views, clicks = _tables(spark, tables_dir)
    return E.event_quality_report(views, clicks, as_of)


def duplicate_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of exactly repeated view or click rows with their number of copies."""
    views, clicks = _tables(spark, tables_dir)
    return E.duplicate_event_rows(views, clicks)


def click_without_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks with no view of the same ad by the same user in the 48 hours before (direct
    links, click fraud).
    """
    views, clicks = _tables(spark, tables_dir)
    return E.click_without_view(views, clicks)


def view_to_click_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each click, the time since the same user's latest view of the same ad within 48
    hours.
    """
    views, clicks = _tables(spark, tables_dir)
    return E.view_to_click_latency(views, clicks)


def suspicious_clickers(spark: SparkSession, tables_dir: str, min_clicks: int = 20) -> DataFrame:
    """(user, ad, hour) with at least ``min_clicks`` clicks: likely click bots."""
    return E.suspicious_clickers(T.ad_clicks(spark, tables_dir), min_clicks)


def view_spikes(spark: SparkSession, tables_dir: str, factor: float = 5.0,
                min_views: int = 20) -> DataFrame:
    """Hours where an ad's views reach ``factor`` times its previous-day hourly mean and at
    least ``min_views``.
    """
    return E.view_spikes(T.ad_views(spark, tables_dir), factor, min_views)


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user token: views, clicks, distinct ads viewed, first and last activity."""
    views, clicks = _tables(spark, tables_dir)
    return U.user_activity_summary(views, clicks)


def user_sessions(spark: SparkSession, tables_dir: str, gap="30 minutes") -> DataFrame:
    """Each user's events split into sessions by more than ``gap`` of inactivity."""
    views, clicks = _tables(spark, tables_dir)
    return U.user_sessions(views, clicks, gap)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewers, clickers and users per UTC day."""
    views, clicks = _tables(spark, tables_dir)
    return U.daily_active_users(views, clicks)


def user_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first-active-day cohort: users, returns the next day and within seven days."""
    views, clicks = _tables(spark, tables_dir)
    return U.user_return_rate(views, clicks)


def approx_viewers_per_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewers per ad over all history, estimated with HyperLogLog++."""
    return K.approx_viewers_per_ad(T.ad_views(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per UTC day over both tables, estimated with HyperLogLog++."""
    views, clicks = _tables(spark, tables_dir)
    return K.approx_daily_active_users(views, clicks)


def heavy_hitter_ads(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Ads holding at least ``share`` of all views, with their view counts."""
    return K.heavy_hitter_ads(T.ad_views(spark, tables_dir), share)


def coview_pairs(spark: SparkSession, tables_dir: str, min_users: int = 2) -> DataFrame:
    """Ad pairs viewed by the same user on the same day, with the number of such users (at
    least ``min_users``).
    """
    return V.coview_pairs(T.ad_views(spark, tables_dir), min_users)


def related_ads_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each ad, the ten ads most often viewed by the same users on the same day."""
    return V.related_ads_top(T.ad_views(spark, tables_dir), 10)


def coview_clusters(spark: SparkSession, tables_dir: str, min_users: int = 3) -> DataFrame:
    """Connected components of ads linked by at least ``min_users`` common same-day viewers."""
    return V.coview_clusters(T.ad_views(spark, tables_dir), min_users)


def uuid_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User tokens seen in more than one letter case, with their rows per table."""
    views, clicks = _tables(spark, tables_dir)
    return E.uuid_case_variants(views, clicks)


def recommended_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten ads for each user that they have not viewed, by how often others viewed them
    together with the ads that the user did view.
    """
    return V.recommended_ads(T.ad_views(spark, tables_dir))
