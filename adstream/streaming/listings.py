"""Streaming jobs of the listing flow.

``load_listings``   listing messages -> stored listing table (+ quarantine).
``upsert_current``  listing messages -> current-listings table keyed by code.
``new_listings``    landed pages -> new ads per poll -> listings, rejects and
                    one message per poll.

New-ad detection compares poll s of a feed with poll s - 1.  Pages land in any
order, and a poll is decided in the micro-batch that completes the pair,
whichever of the two lands last.  A poll's ads are kept only until both its
neighbours have landed, so a batch reads the edges of each feed, not its past.
Polls whose predecessor has not landed are left open; ``drain`` treats all
their ads as new.  If a predecessor lands after that, the stream decides the
poll and its result takes the place of the drained one.

The messages can also be published to a topic, which takes nothing back: there
a poll that was published as drained stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (ArrayType, BooleanType, DateType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from adstream.operators import listings as L
from adstream.operators import pages as G
from adstream.sources import schemas
from adstream.sources.tables import folder_exists, no_rows, read_kafka_stream, read_stream
from adstream.sources.versions import latest_version, read_version, write_version
from adstream.streaming import events as SE
from adstream.streaming import topics
from adstream.streaming.compaction import merge_days, merged_days, read_days
from adstream.streaming.events import run_batches, run_once
from adstream.streaming.seen import Seen
from adstream.streaming.segments import Segments
from adstream.streaming.sinks import read_batches, write_batch

LISTING_PARTITION = "listing_date"
LISTING_TABLE = StructType([*schemas.STORED_LISTING.fields, StructField(LISTING_PARTITION, DateType())])


def _stored(listings: DataFrame) -> DataFrame:
    return listings.select(*L.STORED_COLUMNS)


def store_listings(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Unpack a stream of listing messages into the listing table, partitioned by date of time.

    Messages that are not a JSON array go to the quarantine table with their
    raw value.  Both writes are idempotent per micro-batch.
    """
    def per_batch(fresh: DataFrame, batch_id: int) -> None:
        rejects = fresh.select(*schemas.MESSAGE_ID, "value", L.message_reject_reason(F.col("value")).alias("reason"))
        rows = _stored(L.unpack(fresh, [])).withColumn(LISTING_PARTITION, F.to_date("time"))
        write_batch(rows, table_path, batch_id, [LISTING_PARTITION])
        write_batch(rejects.where(F.col("reason").isNotNull()), quarantine_path, batch_id)
    return run_once(stream, per_batch, checkpoint, available_now)


def load_listings(spark: SparkSession, messages_path: str, table_path: str, quarantine_path: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store the listings of a folder of landed messages."""
    stream = read_stream(spark, messages_path, schemas.ENVELOPE, max_files_per_trigger or SE.MAX_FILES_PER_TRIGGER)
    return store_listings(stream, table_path, quarantine_path, checkpoint, available_now)


def load_kafka_listings(spark: SparkSession, bootstrap_servers: str, topic: str, table_path: str,
                        quarantine_path: str, checkpoint: str, starting_offsets: str = "latest",
                        available_now: bool = False) -> StreamingQuery:
    """Store the listings of a broker topic, from its end unless told otherwise (needs the Kafka jar)."""
    stream = read_kafka_stream(spark, bootstrap_servers, topic, starting_offsets)
    return store_listings(stream, table_path, quarantine_path, checkpoint, available_now)


def read_listing_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_days(spark, table_path, LISTING_TABLE).select(*L.STORED_COLUMNS)


def merge_listing_files(spark: SparkSession, table_path: str, loading: bool = False) -> DataFrame:
    """Merge the small files of the listing table; returns the rows and files of each date."""
    merge_days(spark, table_path, LISTING_TABLE, LISTING_PARTITION, loading)
    return merged_days(spark, table_path).select(F.col("day").alias(LISTING_PARTITION), "rows", "files")


def upsert_current(spark: SparkSession, messages_path: str, table_path: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge listings into a current-listings table by code as messages arrive.

    The latest listing is chosen by a total order and merging a row twice
    changes nothing, so arrival order, redeliveries and replays do not change
    the result.
    """
    stream = read_stream(spark, messages_path, schemas.ENVELOPE, SE.MAX_FILES_PER_TRIGGER)
    table = Segments(spark, table_path, schemas.STORED_LISTING, L.latest_per_code)
    return run_batches(stream, lambda batch, n: table.add(_stored(L.unpack(batch, [])), n), checkpoint, available_now)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    return Segments(spark, table_path, schemas.STORED_LISTING, L.latest_per_code).read()


# ---------------------------------------------------------------- new listings

AD = StructType([StructField("pos", IntegerType()),
                 *[StructField(c, StringType()) for c in ("type", "code", "title", "year", "price", "mileage")]])
POLL = StructType([StructField("feed_id", StringType()), StructField("poll_seq", LongType())])
LANDED = StructType([*POLL.fields, StructField("fetched_at", TimestampType()), StructField("ads", ArrayType(AD))])
MESSAGE = StructType([*POLL.fields, StructField("key", StringType()), StructField("value", StringType())])
REJECT = StructType([*POLL.fields, StructField("pos", IntegerType()), StructField("code", StringType()),
                     StructField("reason", StringType())])
POLL_LISTING = StructType([*POLL.fields, *LISTING_TABLE.fields])
DRAINED = StructType([StructField("drained", BooleanType())])
DRAINED_MESSAGE = StructType([*MESSAGE.fields, StructField("after_batch", LongType())])


def polls_with_ads(pages: DataFrame) -> DataFrame:
    """Each landed page with its ads (banners left out); an unreadable page has none."""
    ads = F.transform("items", lambda x, i: F.struct(i.cast("int").alias("pos"), *G.ad_fields(x)))
    kept = F.filter(ads, lambda a: ~G.is_banner(a["type"]))
    # two uses of the items keep the parse in a step of its own; within transform() it would run several times a page
    return G.page_items(pages).select(*schemas.POLL_ID, "fetched_at", F.when(F.col("items").isNotNull(), kept)
                                      .otherwise(F.array().cast(ArrayType(AD))).alias("ads"))


def _new_ads(polls: DataFrame) -> DataFrame:
    """Ads of polls (with ``seen``, the codes of the poll before) that are new."""
    unseen = F.filter("ads", lambda a: a["code"].isNull() | ~F.array_contains("seen", a["code"]))
    return polls.select(*schemas.POLL_ID, "fetched_at", F.explode(unseen).alias("ad")).select(
        *schemas.POLL_ID, "fetched_at", "ad.*")


def _codes(ads: str) -> Column:
    return F.filter(F.transform(ads, lambda a: a["code"]), lambda c: c.isNotNull())


def decide(fresh: DataFrame, landed: DataFrame) -> DataFrame:
    """Polls that ``fresh`` pages complete, with the codes ``seen`` on the poll before.

    ``landed`` holds the polls of earlier batches.  A poll is complete once
    its predecessor has landed too; a feed's first poll has none.
    """
    keys = schemas.POLL_ID
    around = fresh.select("feed_id", F.explode(F.array(F.col("poll_seq") - 1, F.col("poll_seq") + 1)).alias("poll_seq"))
    polls = (fresh.withColumn("fresh", F.lit(True))
             .unionByName(landed.join(around.distinct(), keys, "left_semi").withColumn("fresh", F.lit(False))))
    before = polls.select("feed_id", (F.col("poll_seq") + 1).alias("poll_seq"), _codes("ads").alias("seen"),
                          F.col("fresh").alias("fresh_before"))
    first = F.col("poll_seq") <= 1
    return (polls.join(before, keys, "left")
            .where(F.when(first, F.col("fresh")).otherwise(F.col("fresh") | F.col("fresh_before"))
                   & (first | F.col("seen").isNotNull()))
            .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>"))))


class _Polls:
    """What a stream of landed pages keeps under ``out_dir``: which polls landed, and the ads that open ones still need."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.seen = Seen(spark, out_dir + "/seen", LANDED, schemas.POLL_ID)
        self.open = Segments(spark, out_dir + "/open", LANDED, lambda polls: polls)

    def add(self, fresh: DataFrame, batch_id: int) -> None:
        """Keep fresh polls, and drop those whose neighbours have both landed."""
        self.seen.add(fresh, batch_id)

        def still_needed(polls: DataFrame) -> DataFrame:
            for offset, name in ((-1, "has_previous"), (1, "has_next")):
                polls = self.seen.with_neighbour(polls, offset, name, batch_id + 1)
            return polls.where(~F.col("has_next") | (~F.col("has_previous") & (F.col("poll_seq") > 1))).select(LANDED.names)
        self.open.merge = still_needed
        self.open.add(fresh, batch_id)

    def without_previous(self, rows: DataFrame) -> DataFrame:
        """Rows of polls whose predecessor has not landed, but should have."""
        marked = self.seen.with_neighbour(rows, -1, "has_previous", self.seen.segments.last_batch() + 1)
        return marked.where(~F.col("has_previous") & (F.col("poll_seq") > 1)).drop("has_previous")

    def waiting(self) -> DataFrame:
        """Polls that are not decided because their predecessor has not landed."""
        polls = self.open.before(self.open.last_batch() + 1)
        return self.without_previous(polls).withColumn("seen", F.array().cast("array<string>"))


def _publish(new_ads: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write rejects, one message per poll, and listings."""
    new_ads = G.with_reason(new_ads).persist()
    listings, rejects = G.split_listings(new_ads)
    write_batch(rejects, out_dir + "/quarantine", batch_id)
    write_batch(G.pack_messages(listings), out_dir + "/messages", batch_id)
    write_batch(listings.select(*schemas.POLL_ID, *L.STORED_COLUMNS).withColumn(LISTING_PARTITION, F.to_date("time")),
                out_dir + "/listings", batch_id, [LISTING_PARTITION])
    new_ads.unpersist()


def new_listings(spark: SparkSession, pages_path: str, out_dir: str, checkpoint: str, available_now: bool = True,
                 publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Landed pages -> new ads -> listings, rejects and one message per poll.

    Writes under ``out_dir``: ``messages`` (key, value per poll), ``listings``
    and ``quarantine`` (rejected ads), and keeps ``seen`` and ``open`` polls
    there.  ``publish`` also gets each batch's messages.
    """
    polls = _Polls(spark, out_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = polls_with_ads(polls.seen.fresh(batch, batch_id)).persist()
        decided = decide(fresh, polls.open.before(batch_id)).persist()
        _publish(_new_ads(decided), out_dir, batch_id)
        if publish:
            publish(read_batches(spark, out_dir + "/messages", MESSAGE, after=batch_id - 1, before=batch_id + 1), batch_id)
        polls.add(fresh, batch_id)
        decided.unpersist()
        fresh.unpersist()
    pages = read_stream(spark, pages_path, schemas.SEARCH_PAGE, SE.MAX_FILES_PER_TRIGGER)
    return run_batches(pages, per_batch, checkpoint, available_now)


def drain(spark: SparkSession, out_dir: str) -> None:
    """Publish the polls that still wait for a predecessor, all their ads as new.

    For the end of a finite input.  Each call writes a complete set of its own
    under ``drained``, and readers use the newest, less what the stream has
    decided since.
    """
    run = _drained_sets(spark, out_dir)
    _publish(_new_ads(_Polls(spark, out_dir).waiting()), f"{out_dir}/drained/{run}", 0)
    # written last: a set counts once it is complete
    write_batch(spark.createDataFrame([(True,)], DRAINED), f"{out_dir}/drained/{run}/done", 0)


def _drained_sets(spark: SparkSession, out_dir: str) -> int:
    """How many complete sets there are."""
    run = 0
    while not read_batches(spark, f"{out_dir}/drained/{run}/done", DRAINED).isEmpty():
        run += 1
    return run


def _read_published(spark: SparkSession, out_dir: str, table: str, schema: StructType) -> DataFrame:
    published = read_batches(spark, f"{out_dir}/{table}", schema)
    if run := _drained_sets(spark, out_dir):
        extra = read_batches(spark, f"{out_dir}/drained/{run - 1}/{table}", schema)
        published = published.unionByName(_Polls(spark, out_dir).without_previous(extra))
    return published


class ListingTopic:
    """Publishes the message of each poll to a topic, in order and once.

    ``folders`` hold the topic's messages; new ones go to the last of them.
    """

    def __init__(self, spark: SparkSession, folders: list[str], out_dir: str, topic: str = "listings"):
        self.spark, self.folder, self.topic, self.out_dir = spark, folders[-1], topic, out_dir
        self.start = topics.stored_ends(spark, folders, out_dir + "/topic_start").get((topic, 0), 0)

    def _drained(self) -> DataFrame:
        """Messages of polls that were published without their predecessor, and after which batch."""
        path = self.out_dir + "/published_when_drained"
        if latest_version(self.spark, path) is None:
            return no_rows(self.spark, DRAINED_MESSAGE)
        return read_version(self.spark, path)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Add a batch's messages, but for polls that were published when drained."""
        new = messages.join(self._drained(), schemas.POLL_ID, "left_anti")
        topics.publish(new, self.folder, f"batch-{batch_id}", self.topic, self.start + batch_id * topics.BATCH_OFFSETS,
                       schemas.POLL_ID)

    def drain(self) -> None:
        """Publish the polls that still wait for a predecessor, all their ads as new; for the end of a finite input.

        What is to be published is stored first, so a run that breaks off is
        completed by the next one with the same offsets.
        """
        polls, drained = _Polls(self.spark, self.out_dir), self._drained()
        new = (G.pack_messages(G.normalize_listings(_new_ads(polls.waiting()))).join(drained, schemas.POLL_ID, "left_anti")
               .withColumn("after_batch", F.lit(polls.open.last_batch()).cast("long")).persist())
        if not new.isEmpty():
            write_version(drained.unionByName(new), self.out_dir + "/published_when_drained")
        new.unpersist()
        last = self._drained().agg(F.max("after_batch")).first()[0]
        name = f"drained-{last}"
        if last is not None and not folder_exists(self.spark, f"{self.folder}/{name}/_SUCCESS"):
            first_offset = self.start + last * topics.BATCH_OFFSETS + topics.BATCH_OFFSETS // 2
            topics.publish(self._drained().where(F.col("after_batch") == last), self.folder, name, self.topic, first_offset,
                           schemas.POLL_ID)


def publish_new_listings(spark: SparkSession, pages_path: str, topic_folders: list[str], out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Landed pages -> one message per poll with new listings, added to a topic."""
    topic = ListingTopic(spark, topic_folders, out_dir)
    return new_listings(spark, pages_path, out_dir, checkpoint, available_now, topic.publish)


def load_topic_from_end(spark: SparkSession, topic_folders: list[str], table_path: str, quarantine_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the listings of messages that are published after the loader's first start; a restart continues."""
    stream = topics.read_from_end(spark, topic_folders, checkpoint.rstrip("/") + "-start", SE.MAX_FILES_PER_TRIGGER)
    return store_listings(stream, table_path, quarantine_path, checkpoint, available_now)


def read_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """One message per poll with accepted new listings."""
    return _read_published(spark, out_dir, "messages", MESSAGE)


def read_new_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_published(spark, out_dir, "listings", POLL_LISTING).select(*L.STORED_COLUMNS)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """New ads that could not be normalised, with the first field that failed."""
    return _read_published(spark, out_dir, "quarantine", REJECT)
