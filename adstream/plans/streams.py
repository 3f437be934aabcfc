"""Streaming jobs run over landed tables until all input is consumed.

Each job gets a fresh folder under the checkpoint root, runs its stream with
an ``availableNow`` trigger, then starts it again from the same checkpoint
(a restart, which must add nothing) and returns its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstream.plans._io import output_folder
from adstream.sources.tables import table_path
from adstream.streaming import events as SE
from adstream.streaming import listings as SL
from adstream.streaming.compaction import remove_replaced
from adstream.streaming.reports import ScheduledReports, schedule_reports


def _twice(run):
    run()
    run()


def _ingest(spark, tables_dir, topic, output_dir):
    out = output_folder(spark, f"ingest_{topic}_stream", output_dir)
    _twice(lambda: SE.ingest_events(spark, table_path(tables_dir, "event_messages"), topic,
                                    out + "/table", out + "/checkpoint"))
    return SE.read_event_table(spark, out + "/table").select("ad_id", "timestamp", "uuid")


def ingest_click_stream(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Click messages decoded continuously into the click table, exactly once across restarts.
    """
    return _ingest(spark, tables_dir, "click", output_dir)


def ingest_view_stream(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """View messages decoded continuously into the view table, exactly once across restarts."""
    return _ingest(spark, tables_dir, "view", output_dir)


def stream_dedupe_messages(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Each landed message passed on once, continuously, redeliveries dropped across restarts.
    """
    out = output_folder(spark, "stream_dedupe_messages", output_dir)
    _twice(lambda: SE.dedupe_messages(spark, table_path(tables_dir, "event_messages"),
                                      out + "/messages", out + "/checkpoint"))
    return SE.read_deduped(spark, out + "/messages")


def stream_views_per_window(spark: SparkSession, tables_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Views per ad in 30-minute windows, counted continuously, late rows included."""
    out = output_folder(spark, "stream_views_per_window", output_dir)
    _twice(lambda: SE.views_per_window(spark, table_path(tables_dir, "ad_views"),
                                       out + "/table", out + "/checkpoint"))
    return SE.read_views_per_window(spark, out + "/table")


def stream_ctr_by_window(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Views, clicks and CTR per ad in 30-minute windows from both streams, continuously."""
    out = output_folder(spark, "stream_ctr_by_window", output_dir)
    _twice(lambda: SE.ctr_per_window(spark, table_path(tables_dir, "ad_views"),
                                     table_path(tables_dir, "ad_clicks"),
                                     out + "/table", out + "/checkpoint"))
    return SE.read_ctr_per_window(spark, out + "/table")


def stream_active_users_hourly(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """Distinct viewing users per hour, estimated continuously with mergeable sketches."""
    out = output_folder(spark, "stream_active_users_hourly", output_dir)
    _twice(lambda: SE.active_users_hourly(spark, table_path(tables_dir, "ad_views"),
                                          out + "/table", out + "/checkpoint"))
    return SE.read_active_users_hourly(spark, out + "/table")


def load_listing_messages(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Listing messages loaded continuously into the listing table (rejects quarantined)."""
    out = output_folder(spark, "load_listing_messages", output_dir)
    _twice(lambda: SL.load_listings(spark, table_path(tables_dir, "listing_messages"),
                                    out + "/listings", out + "/quarantine",
                                    out + "/checkpoint"))
    return SL.read_listing_table(spark, out + "/listings")


def upsert_current_listings(spark: SparkSession, tables_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Listing messages merged continuously into a current-listings table keyed by code."""
    out = output_folder(spark, "upsert_current_listings", output_dir)
    _twice(lambda: SL.upsert_current(spark, table_path(tables_dir, "listing_messages"),
                                     out + "/current", out + "/checkpoint"))
    return SL.read_current(spark, out + "/current")


def _new_listings(spark, tables_dir, job, output_dir):
    out = output_folder(spark, job, output_dir)
    pages = table_path(tables_dir, "search_pages")
    _twice(lambda: SL.new_listings(spark, pages, out, out + "/checkpoint"))
    # the landed table is complete: polls still waiting for a predecessor
    # that never landed are decided now
    SL.drain(spark, out)
    return out


def stream_new_listing_messages(spark: SparkSession, tables_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """The new-listing flow run continuously over landed pages; returns the published messages.
    """
    out = _new_listings(spark, tables_dir, "stream_new_listing_messages", output_dir)
    return SL.read_messages(spark, out)


def store_new_listings(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Landed pages to newly seen, normalised listings stored in the listing table,
    continuously.
    """
    out = _new_listings(spark, tables_dir, "store_new_listings", output_dir)
    return SL.read_new_listings(spark, out)


def publish_and_load_listings(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """New listings sent through the topic: one job publishes them after the messages that are there
    already, another starts at the topic's end and stores what comes after.
    """
    out = output_folder(spark, "publish_and_load_listings", output_dir)
    topic = [table_path(tables_dir, "listing_messages"), out + "/topic"]

    def load():
        SL.load_topic_from_end(spark, topic, out + "/listings", out + "/quarantine", out + "/loader")

    def publish():
        SL.publish_new_listings(spark, table_path(tables_dir, "search_pages"), topic, out + "/publisher",
                                out + "/publisher_checkpoint")
    load()  # from here on the loader knows where the topic ended
    _twice(publish)
    # the landed table is complete: polls still waiting for a predecessor
    # that never landed are published now
    SL.ListingTopic(spark, topic, out + "/publisher").drain()
    _twice(load)
    return SL.read_listing_table(spark, out + "/listings")


def compact_listing_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """The listing table loaded in small batches, then the many files of each date merged into few;
    returns the rows and files of each date.
    """
    out = output_folder(spark, "compact_listing_table", output_dir)
    SL.load_listings(spark, table_path(tables_dir, "listing_messages"), out + "/listings", out + "/quarantine",
                     out + "/checkpoint", max_files_per_trigger=max_files_per_trigger)
    merged = SL.merge_listing_files(spark, out + "/listings")
    remove_replaced(spark, out + "/listings", keep_seconds=0)  # nobody reads the new table yet
    return merged


def scheduled_ctr_reports(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Both 48-hour click-through reports for every half hour, over the messages that had arrived by
    then.
    """
    out = output_folder(spark, "scheduled_ctr_reports", output_dir)
    _twice(lambda: schedule_reports(spark, table_path(tables_dir, "event_messages"), out, out + "/checkpoint"))
    return ScheduledReports(spark, out).read()
