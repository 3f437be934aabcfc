"""What streams keep between batches: it stays small, and a batch reads as little of it late as early."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F
from adstream.sources import schemas
from adstream.sources import tables as T
from adstream.streaming import listings as SL
from adstream.streaming import topics
from adstream.streaming.seen import BLOCK, Seen
from adstream.streaming.segments import Segments, covering


def _covered(segment):
    width = (segment + 1) & -(segment + 1)
    return range(segment + 1 - width, segment + 1)


def test_few_segments_hold_all_earlier_batches():
    for batches in [*range(200), 1000, 123456]:
        found = covering(batches)
        assert len(found) <= batches.bit_length()
        assert sum(len(_covered(n)) for n in found) == batches
    missing = {7, 12}
    held = [b for n in covering(14, lambda n: n not in missing) for b in _covered(n)]
    assert sorted(set(held) - missing) == [b for b in range(14) if b not in missing] and len(held) == len(set(held))


def test_covered_segments_are_removed_by_their_writer(spark):
    folder = tempfile.mkdtemp(prefix="segments-", dir="/tmp")
    df = spark.createDataFrame([("a", 1)], "k string, n long")
    merge = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    table = Segments(spark, folder, df.schema, merge, keep_seconds=0)
    for batch in range(8):
        table.add(df, batch)
        table.add(df, batch)  # replayed: needs the segments before it
    left = {n for n in range(8) if T.folder_exists(spark, f"{folder}/{n}")}
    assert left < set(range(8)) and {7} <= left
    assert [tuple(r) for r in Segments(spark, folder, df.schema, merge).read().collect()] == [("a", 8)]


def test_seen_numbers_in_any_order(spark):
    """Messages of two partitions land at random, some again; each is fresh once, and gapless offsets take few rows."""
    chance = random.Random(1)
    schema = "topic string, partition int, offset long, text string"
    seen = Seen(spark, tempfile.mkdtemp(prefix="seen-", dir="/tmp"), spark.createDataFrame([], schema).schema, schemas.MESSAGE_ID)
    messages = [("t", p, BLOCK - 40 + n, f"{p} {n}") for p in (0, 1) for n in range(80)]
    chance.shuffle(messages)
    landed, passed = [messages[at:at + 20] for at in range(0, 160, 20)], []
    for batch_id, part in enumerate(landed):
        batch = spark.createDataFrame(part + part[:3] + chance.sample(messages[:20 * batch_id + 1], 1), schema)
        fresh = seen.fresh(batch, batch_id).persist()
        passed += map(tuple, fresh.collect())
        seen.add(fresh, batch_id)
        fresh.unpersist()
    assert sorted(passed) == sorted(messages)
    assert seen.segments.before(len(landed)).count() == 4  # one range a partition on each side of the block's limit


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_that_does_not_exist_yet_costs_nothing(spark):
    """The first batch is not joined with earlier ones, nor read through for its range of numbers."""
    folder = tempfile.mkdtemp(prefix="first-", dir="/tmp")
    batch = spark.createDataFrame([("t", 0, n) for n in (3, 1, 3, None, None)], "topic string, partition int, offset long")
    seen = Seen(spark, folder, batch.schema, schemas.MESSAGE_ID)
    fresh = seen.fresh(batch, 0)
    assert "Union" not in _plan(fresh)
    assert sorted(str(r.offset) for r in fresh.collect()) == ["1", "3", "None", "None"]  # those without a number all pass
    seen.add(fresh, 0)
    assert "Union" in _plan(seen.fresh(batch, 1))


def test_a_batch_without_numbers_has_nothing_fresh(spark):
    """Whether or not there were earlier batches."""
    batch = spark.createDataFrame([("t", 0, None)], "topic string, partition int, offset long")
    seen = Seen(spark, tempfile.mkdtemp(prefix="none-", dir="/tmp"), batch.schema, schemas.MESSAGE_ID)
    assert seen.fresh(batch, 0).isEmpty()
    seen.add(spark.createDataFrame([("t", 0, 1)], batch.schema), 0)
    assert seen.fresh(batch, 1).isEmpty()


def test_a_page_is_parsed_once(spark):
    """Pages made up for the test; within transform() the parse would run for each use of its result."""
    ad = '{"type": "%s", "detail": {"code": "%s"}}'
    bodies = ['{"data": {"ads": [%s, %s, null]}}' % (ad % ("banner", "a"), ad % ("ad", "b")), '{"data": {"ads": []}}', "{}", "[1", None]
    pages = spark.createDataFrame([("f", n, None, body) for n, body in enumerate(bodies)], schemas.SEARCH_PAGE)
    polls = SL.polls_with_ads(pages)
    assert not any("transform(" in step and "from_json(" in step for step in _plan(polls).splitlines())
    found = {r.poll_seq: [(a.pos, a.code) for a in r.ads] for r in polls.collect()}
    assert found == {0: [(1, "b"), (2, None)], 1: [], 2: [], 3: [], 4: []}


def test_a_new_feed_does_not_read_old_pages(spark):
    """Pages made up for the test: one feed runs for long, then another begins at its first poll."""
    work = tempfile.mkdtemp(prefix="feeds-", dir="/tmp")
    body = '{"data": {"ads": [{"type": "ad", "detail": {"code": "c%d"}}]}}'
    page = "feed_id string, poll_seq long, fetched_at timestamp, body string"

    def land(feed, polls):
        rows = [(feed, n, None, body % n) for n in polls]
        spark.createDataFrame(rows, page).coalesce(1).write.mode("append").parquet(work + "/pages")
        SL.new_listings(spark, work + "/pages", work + "/out", work + "/checkpoint")
    for start in (1, 21, 41):
        land("old", range(start, start + 20))
    land("new", [1, 2])
    state = SL._Polls(spark, work + "/out")
    kept = {(r.feed_id, r.poll_seq) for r in state.open.read().collect()}
    assert {("old", 60), ("new", 2)} <= kept and len(kept) <= 4
    assert state.waiting().count() == 0


def test_messages_to_publish_are_worked_out_once(spark, monkeypatch):
    """Pages made up for the test: the second one waits for a page that never lands."""
    work, plans = tempfile.mkdtemp(prefix="publish-", dir="/tmp"), {"numbered": [], "stored": []}
    number, store = topics.number_rows, SL.write_version
    monkeypatch.setattr(topics, "number_rows", lambda df, *a: plans["numbered"].append(_plan(df)) or number(df, *a))
    monkeypatch.setattr(SL, "write_version", lambda df, *a: plans["stored"].append(_plan(df)) or store(df, *a))
    body = ('{"data": {"ads": [{"type": "ad", "detail": {"code": "c%d", "title": "Peugeot، 206", "year": "1390", "mileage": "5"}, '
            '"price": {"price": "1"}}]}}')
    rows = [("f", n, dt.datetime(2024, 3, 1), body % n) for n in (1, 3)]
    spark.createDataFrame(rows, schemas.SEARCH_PAGE).write.parquet(work + "/pages")
    SL.publish_new_listings(spark, work + "/pages", [work + "/topic"], work + "/out", work + "/publisher")
    SL.ListingTopic(spark, [work + "/topic"], work + "/out").drain()
    assert len(plans["numbered"]) == 2 and len(plans["stored"]) == 1
    for plan in plans["numbered"] + plans["stored"]:
        assert "InMemoryTableScan" in plan
    assert "Join" not in plans["numbered"][0]  # nothing was published out of turn yet
    published = spark.read.option("recursiveFileLookup", "true").parquet(work + "/topic").orderBy("offset")
    assert [r.poll_seq for r in published.collect()] == [1, 3]


def test_ends_are_kept_for_each_partition(spark):
    work = tempfile.mkdtemp(prefix="ends-", dir="/tmp")
    rows = [(None, None, "t", 0, 5, None, 0), (None, None, "t", 1, 2, None, 0)]
    spark.createDataFrame(rows, schemas.ENVELOPE).write.parquet(work + "/topic")
    assert topics.stored_ends(spark, [work + "/topic", work + "/none"], work + "/start") == {("t", 0): 6, ("t", 1): 3}
    later = spark.createDataFrame([(None, None, "t", p, n, None, 0) for p in (0, 1, 2) for n in (3, 6)], schemas.ENVELOPE)
    later.write.mode("append").parquet(work + "/topic")
    ends = topics.stored_ends(spark, [work + "/topic"], work + "/start")
    new = later.where(topics.is_new(ends)).select("partition", "offset").collect()
    assert sorted(map(tuple, new)) == [(0, 6), (1, 3), (1, 6), (2, 3), (2, 6)]
