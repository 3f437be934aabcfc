"""Merging the small files of the listing table: readers see each row once at any moment."""

import os
import tempfile

from pyspark.sql import functions as F

from adstream.operators import listings as L
from adstream.plans import streams
from adstream.sources import tables as T
from adstream.sources.versions import latest_version
from adstream.streaming import compaction
from adstream.streaming import listings as SL
from tests.conftest import data_dir, spark_rows


def _land(messages, folder, parts):
    for piece in messages.randomSplit([1.0] * parts, seed=2):
        piece.coalesce(1).write.mode("append").parquet(folder)


def test_rows_stay_and_files_become_few(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="compaction-", dir="/tmp")
    landed, table = T.listing_messages(spark, data_dir("sf0.01")), work + "/table"
    early, late = landed.randomSplit([2.0, 1.0], seed=4)
    load = lambda: SL.load_listings(spark, work + "/messages", table, work + "/bad", work + "/checkpoint",
                                    max_files_per_trigger=1)
    stored = lambda: spark_rows(SL.read_listing_table(spark, table))
    expected = lambda: spark_rows(L.unpack(spark.read.parquet(work + "/messages").distinct(), []).select(*L.STORED_COLUMNS))
    _land(early, work + "/messages", 3)
    load()
    before = stored()
    assert before == expected()
    with monkeypatch.context() as broken:  # a merge that breaks off before its list of files is stored
        broken.setattr(compaction, "write_version", lambda *_: 1 / 0)
        try:
            SL.merge_listing_files(spark, table)
        except ZeroDivisionError:
            pass
    assert stored() == before
    days = SL.merge_listing_files(spark, table)
    assert {r.files for r in days.collect()} == {1}
    assert stored() == before
    version = latest_version(spark, table + "/_merges")
    SL.merge_listing_files(spark, table)
    assert latest_version(spark, table + "/_merges") == version  # merging again changes nothing
    _land(late, work + "/messages", 1)
    load()
    assert stored() == expected()  # merged files and a batch after them
    SL.merge_listing_files(spark, table, loading=True)
    assert stored() == expected()
    days = SL.merge_listing_files(spark, table)
    compaction.remove_replaced(spark, table, keep_seconds=3600)
    assert stored() == expected()
    compaction.remove_replaced(spark, table, keep_seconds=0)
    assert stored() == expected()
    files = [f for folder, _, names in os.walk(table) for f in names if f.endswith(".parquet") and "_merges" not in folder]
    assert len(files) == days.count() == days.agg(F.sum("files")).first()[0]


def test_large_days_are_cut(spark, monkeypatch):
    monkeypatch.setattr(compaction, "FILE_BYTES", 2500)
    # otherwise partitions as small as these are put together, whole days with them
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    out = tempfile.mkdtemp(prefix="compaction-", dir="/tmp")
    days = streams.compact_listing_table(spark, data_dir("sf0.1"), out).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = {r.day: r.bytes for r in compaction.merged_days(spark, out + "/listings").collect()}
    assert any(r.files > 1 for r in days)
    assert all(r.files <= -(-sizes[r.listing_date] // 2500) for r in days)
