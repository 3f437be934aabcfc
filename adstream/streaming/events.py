"""Streaming jobs over click and view traffic.

A message is identified by (topic, partition, offset).  The ranges of offsets
that were stored are kept, and each micro-batch stores only messages outside
them, so messages may land in any order, however late, and be delivered any
number of times.

Windowed counts keep no streaming state either: each micro-batch is aggregated
on its own and added to a table with one row per window, so late rows count in
their own window however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BinaryType, DateType, DoubleType, IntegerType, LongType, StructField,
                               StructType, TimestampType)

from adstream.operators import messages as M
from adstream.sources import schemas
from adstream.sources.sinks import append_jdbc
from adstream.sources.tables import read_kafka_stream, read_stream
from adstream.streaming.seen import Seen
from adstream.streaming.segments import Merge, Segments
from adstream.streaming.sinks import read_batches, write_batch

# Files read per micro-batch when a backlog is caught up (None: all available).
MAX_FILES_PER_TRIGGER = None
WINDOW = "30 minutes"


def run_batches(stream: DataFrame, per_batch: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Start ``per_batch`` on every micro-batch; ``available_now`` waits until all that has landed is done."""
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_once(stream: DataFrame, per_batch: Callable[[DataFrame, int], None], checkpoint: str,
             available_now: bool = True) -> StreamingQuery:
    """Start ``per_batch`` on the messages of every micro-batch that no earlier one had, each once."""
    seen = Seen(stream.sparkSession, checkpoint.rstrip("/") + "-seen", stream.schema, schemas.MESSAGE_ID)

    def fresh_only(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.fresh(batch, batch_id).persist()
        per_batch(fresh, batch_id)
        seen.add(fresh, batch_id)
        fresh.unpersist()
    return run_batches(stream, fresh_only, checkpoint, available_now)


EVENT_TABLE = StructType([*schemas.AD_EVENT.fields, StructField("event_date", DateType())])


def store_events(stream: DataFrame, topic: str, table_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Decode the ``topic`` messages of a stream of envelopes into the event table.

    Every message gives one row, malformed ones included, exactly once across
    restarts.  The table is partitioned by ``event_date`` (UTC date of the
    event; NULL times go to the default partition), so reports over a time
    window prune by date.
    """
    def per_batch(fresh: DataFrame, batch_id: int) -> None:
        rows = M.decode_events(fresh)
        write_batch(rows.withColumn("event_date", F.to_date("timestamp")), table_path, batch_id, ["event_date"])
    return run_once(stream.where(F.col("topic") == topic), per_batch, checkpoint, available_now)


def ingest_events(spark: SparkSession, messages_path: str, topic: str, table_path: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the events of a folder of landed messages."""
    return store_events(read_stream(spark, messages_path, schemas.ENVELOPE, MAX_FILES_PER_TRIGGER), topic,
                        table_path, checkpoint, available_now)


def ingest_kafka_events(spark: SparkSession, bootstrap_servers: str, topic: str, table_path: str,
                        checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Store the events of a broker topic, in the same table layout (needs the Kafka jar)."""
    return store_events(read_kafka_stream(spark, bootstrap_servers, topic), topic, table_path, checkpoint,
                        available_now)


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """An ingested event table: ad_id, timestamp, uuid and its partition
    column event_date (used by reports to prune dates)."""
    return read_batches(spark, table_path, EVENT_TABLE)


def ingest_events_to_jdbc(spark: SparkSession, messages_path: str, topic: str, url: str,
                          table: str, checkpoint: str, properties: dict | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Decode the ``topic`` messages and append each micro-batch to a SQL table.

    The checkpoint makes a restart resume after the last committed batch, but a
    batch that fails after some rows were inserted is inserted again when it is
    replayed (Spark's JDBC writer cannot delete them): at-least-once.  Use
    ``ingest_events`` where exactly-once matters.
    """
    stream = read_stream(spark, messages_path, schemas.ENVELOPE, MAX_FILES_PER_TRIGGER)

    def per_batch(fresh: DataFrame, batch_id: int) -> None:
        append_jdbc(M.decode_events(fresh), url, table, properties)
    return run_once(stream.where(F.col("topic") == topic), per_batch, checkpoint, available_now)


def dedupe_messages(spark: SparkSession, messages_path: str, out_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Pass each landed message on once."""
    stream = read_stream(spark, messages_path, schemas.ENVELOPE, MAX_FILES_PER_TRIGGER)
    return run_once(stream, lambda fresh, batch_id: write_batch(fresh, out_path, batch_id), checkpoint, available_now)


def read_deduped(spark: SparkSession, out_path: str) -> DataFrame:
    return read_batches(spark, out_path, schemas.ENVELOPE)


def _window_start(ts):
    return F.window(ts, WINDOW).start


def _counted(events: DataFrame) -> DataFrame:
    """Rows with an ad and a time, with the start of their window."""
    return (events.where(F.col("ad_id").isNotNull() & F.col("timestamp").isNotNull())
            .withColumn("window_start", _window_start("timestamp")))


def _summed(counts: DataFrame) -> DataFrame:
    """One row per window and ad."""
    return counts.groupBy("window_start", "ad_id").agg(
        *[F.sum(c).alias(c) for c in counts.columns if c not in ("window_start", "ad_id")])


def _merged_table(stream: DataFrame, per_row: Callable[[DataFrame], DataFrame], schema: StructType, merge: Merge,
                  table_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Add each micro-batch to a table with one row per key."""
    table = Segments(stream.sparkSession, table_path, schema, merge)
    return run_batches(stream, lambda batch, n: table.add(per_row(batch), n), checkpoint, available_now)


VIEW_COUNTS = StructType([
    StructField("window_start", TimestampType()), StructField("ad_id", IntegerType()),
    StructField("views", LongType())])


def views_per_window(spark: SparkSession, views_path: str, table_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Count the view table per (30-minute window, ad) as rows arrive."""
    stream = read_stream(spark, views_path, schemas.AD_EVENT, MAX_FILES_PER_TRIGGER)
    return _merged_table(stream, lambda rows: _counted(rows).select("window_start", "ad_id", F.lit(1).cast("long").alias("views")),
                         VIEW_COUNTS, _summed, table_path, checkpoint, available_now)


def read_views_per_window(spark: SparkSession, table_path: str) -> DataFrame:
    end = F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")
    return (Segments(spark, table_path, VIEW_COUNTS, _summed).read()
            .select("window_start", end.alias("window_end"), "ad_id", "views"))


CTR_COUNTS = StructType([*VIEW_COUNTS.fields, StructField("clicks", LongType())])


def ctr_per_window(spark: SparkSession, views_path: str, clicks_path: str, table_path: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count views and clicks of both streams per (30-minute window, ad)."""
    views, clicks = (read_stream(spark, path, schemas.AD_EVENT, MAX_FILES_PER_TRIGGER)
                     .withColumns({"views": F.lit(view).cast("long"), "clicks": F.lit(1 - view).cast("long")})
                     for path, view in ((views_path, 1), (clicks_path, 0)))
    return _merged_table(views.unionByName(clicks), lambda rows: _counted(rows).select(*CTR_COUNTS.names), CTR_COUNTS,
                         _summed, table_path, checkpoint, available_now)


def read_ctr_per_window(spark: SparkSession, table_path: str) -> DataFrame:
    return (Segments(spark, table_path, CTR_COUNTS, _summed).read().where(F.col("views") > 0)
            .withColumn("ctr", F.col("clicks").cast("double") / F.col("views")))


USER_SKETCHES = StructType([
    StructField("hour", TimestampType()), StructField("sketch", BinaryType())])

# HyperLogLog sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14


def _united(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("hour").agg(F.hll_union_agg("sketch").alias("sketch"))


def active_users_hourly(spark: SparkSession, views_path: str, table_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a HyperLogLog sketch of the users of each hour as rows arrive."""
    stream = read_stream(spark, views_path, schemas.AD_EVENT, MAX_FILES_PER_TRIGGER)

    def sketches(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("uuid").isNotNull() & F.col("timestamp").isNotNull())
                .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
                .agg(F.hll_sketch_agg("uuid", HLL_LG_K).alias("sketch")))
    return _merged_table(stream, sketches, USER_SKETCHES, _united, table_path, checkpoint, available_now)


def read_active_users_hourly(spark: SparkSession, table_path: str) -> DataFrame:
    return Segments(spark, table_path, USER_SKETCHES, _united).read().select(
        "hour", F.hll_sketch_estimate("sketch").cast(DoubleType()).alias("users_approx"))
