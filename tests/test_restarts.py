"""Streams fed in several landings with restarts in between, and reruns of
batch jobs that write: results must equal one batch pass over all input."""

import os
import tempfile

from pyspark.sql import functions as F

from adstream.operators import listings as L
from adstream.operators import messages as M
from adstream.plans import events, listings, messages
from adstream.sources import tables as T
from adstream.sources.versions import read_version, write_version
from adstream.streaming import events as SE
from adstream.streaming import listings as SL
from adstream.streaming.segments import Segments
from tests.conftest import data_dir, spark_rows


def _land_in_parts(df, folder, parts, run):
    """Write ``df`` to ``folder`` in ``parts`` files, running the stream after each."""
    pieces = df.randomSplit([1.0] * parts, seed=3)
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(folder)
        run()
    run()


def test_ingest_any_landing_order(spark):
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    landed = T.event_messages(spark, data_dir("sf0.01"))
    src = work + "/messages"
    _land_in_parts(landed, src, 3, lambda: SE.ingest_events(
        spark, src, "click", work + "/clicks", work + "/checkpoint"))
    got = SE.read_event_table(spark, work + "/clicks").drop("event_date")
    expected = M.events_of_topic(M.decode_ad_events(landed), "click")
    assert spark_rows(got) == spark_rows(expected)


def test_ingest_broker_order_with_late_redeliveries(spark):
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    landed = T.event_messages(spark, data_dir("sf0.01"))
    src = work + "/messages"
    mid = landed.select(F.percentile_approx("timestamp", 0.5)).first()[0]
    early = landed.where(F.col("timestamp") < F.lit(mid))
    late = landed.where(F.col("timestamp") >= F.lit(mid))
    # copies of early messages delivered again after the later ones
    again = early.where(F.col("offset") % 5 == 0)

    def run():
        SE.ingest_events(spark, src, "view", work + "/views", work + "/checkpoint")

    for part in (early, late, again):
        part.coalesce(1).write.mode("append").parquet(src)
        run()
    run()
    got = SE.read_event_table(spark, work + "/views").drop("event_date")
    expected = M.events_of_topic(M.decode_ad_events(landed), "view")
    assert spark_rows(got) == spark_rows(expected)


def test_windowed_counts_with_restarts(spark):
    work = tempfile.mkdtemp(prefix="windows-", dir="/tmp")
    views = T.ad_views(spark, data_dir("sf0.01"))
    src = work + "/views"
    _land_in_parts(views, src, 3, lambda: SE.views_per_window(
        spark, src, work + "/table", work + "/checkpoint"))
    got = SE.read_views_per_window(spark, work + "/table")
    expected = (views.where(F.col("ad_id").isNotNull() & F.col("timestamp").isNotNull())
                .groupBy(F.window("timestamp", "30 minutes").start.alias("window_start"), "ad_id")
                .agg(F.count(F.lit(1)).alias("views"))
                .select("window_start", (F.col("window_start") + F.expr("INTERVAL 30 MINUTES"))
                        .alias("window_end"), "ad_id", "views"))
    assert spark_rows(got) == spark_rows(expected)


def test_upsert_current_with_restarts(spark):
    work = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    msgs = T.listing_messages(spark, data_dir("sf0.01"))
    src = work + "/messages"
    _land_in_parts(msgs, src, 3, lambda: SL.upsert_current(
        spark, src, work + "/current", work + "/checkpoint"))
    got = SL.read_current(spark, work + "/current")
    expected = L.latest_per_code(L.unpack(T.distinct_messages(msgs), []))
    assert spark_rows(got) == spark_rows(expected)


def test_messages_that_land_weeks_late_are_kept(spark):
    work = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    landed = T.event_messages(spark, data_dir("sf0.01"))
    src, days = work + "/messages", [d[0] for d in landed.select(F.to_date("timestamp")).distinct().collect()]
    days.sort(reverse=True)  # the newest messages land first
    for part in (days[:10], days[20:], days[10:20], days[:3]):
        landed.where(F.to_date("timestamp").isin(part)).coalesce(1).write.mode("append").parquet(src)
        SE.dedupe_messages(spark, src, work + "/out", work + "/checkpoint")
    assert spark_rows(SE.read_deduped(spark, work + "/out")) == spark_rows(T.distinct_messages(landed))


def test_merged_batches_survive_replays_and_broken_writes(spark):
    table = tempfile.mkdtemp(prefix="merged-", dir="/tmp")
    schema = spark.createDataFrame([], "k string, n long").schema
    merge = lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
    segments = lambda: Segments(spark, table, schema, merge)
    add = lambda rows, batch: segments().add(spark.createDataFrame(rows, schema), batch)
    read = lambda: sorted(map(tuple, segments().read().collect()))
    add([("a", 1), ("b", 2)], 0)
    add([("a", 5)], 1)
    add([("a", 5)], 1)  # replayed
    os.makedirs(f"{table}/2")  # a write that stopped before it was complete
    assert read() == [("a", 6), ("b", 2)]
    add([("c", 1)], 2)
    add([("a", 1)], 3)
    assert read() == [("a", 7), ("b", 2), ("c", 1)]


def test_archive_rerun_replaces_partitions(spark):
    out = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    first = events.archive_events_by_day(spark, data_dir("sf0.01"), output_dir=out).count()
    second = events.archive_events_by_day(spark, data_dir("sf0.01"), output_dir=out).count()
    n = T.ad_views(spark, data_dir("sf0.01")).count() + T.ad_clicks(spark, data_dir("sf0.01")).count()
    assert first == second == n


def test_dedupe_listing_table_in_place(spark):
    table = tempfile.mkdtemp(prefix="listings-", dir="/tmp") + "/ad_listings"
    src = T.ad_listings(spark, data_dir("sf0.01"))
    write_version(src, table)
    os.makedirs(f"{table}/1-broken")  # a run that stopped before its version was complete
    assert read_version(spark, table).count() == src.count()
    out = listings.dedupe_stored_listings(spark, data_dir("sf0.01"), table_path=table)
    assert spark_rows(out) == spark_rows(src.distinct())
    assert read_version(spark, table).count() == src.distinct().count()
    # running it again changes nothing
    again = listings.dedupe_stored_listings(spark, data_dir("sf0.01"), table_path=table)
    assert again.count() == src.distinct().count()
