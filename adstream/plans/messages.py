"""Jobs over landed click and view messages (the broker envelope table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstream.functions.times import DEFAULT_LOOKBACK, cutoff
from adstream.operators import ctr as C
from adstream.operators import messages as M
from adstream.operators import repairs as R
from adstream.plans._io import output_folder
from adstream.sources import tables as T
from adstream.sources.schemas import MESSAGE_ID
from adstream.sources.sinks import append_new
from adstream.sources.versions import write_version


def decode_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed click and view message decoded into one typed row with its
    coordinates.
    """
    return M.decode_ad_events(T.event_messages(spark, tables_dir))


def malformed_event_messages(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Quarantine list of undecodable messages, written to ``<output>/quarantine`` with
    their value, so that they can be replayed.
    """
    rejects = M.malformed_event_messages(T.event_messages(spark, tables_dir))
    path = output_folder(spark, "malformed_event_messages", output_dir) + "/quarantine"
    append_new(rejects, path, MESSAGE_ID)
    return spark.read.parquet(path).select(*MESSAGE_ID, "reason")


def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per broker message: redelivered copies removed."""
    return M.dedupe_redelivered(T.event_messages(spark, tables_dir))


def late_event_messages(spark: SparkSession, tables_dir: str,
                        max_lag_seconds: float = 600.0) -> DataFrame:
    """Messages whose payload time lags the broker time by more than ``max_lag_seconds``."""
    return M.late_event_messages(T.event_messages(spark, tables_dir), max_lag_seconds)


def ingest_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and broker hour: deliveries, distinct messages, redeliveries and malformed
    messages.
    """
    return M.ingest_volume_by_hour(T.event_messages(spark, tables_dir))


def live_ctr_from_messages(spark: SparkSession, tables_dir: str, as_of=None,
                           lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """The trailing CTR report straight from landed messages.

    Messages are decoded and filtered by event time before redeliveries are
    removed, so only ids and ads of the reported window are shuffled.
    """
    start = cutoff(as_of, lookback)
    recent = C.since(M.decode_events(T.event_messages(spark, tables_dir), MESSAGE_ID), start)
    once = recent.select("topic", "partition", "offset", "ad_id", "timestamp").distinct()
    is_view = F.col("topic") == "view"
    counted = once.where(is_view | ((F.col("topic") == "click") & F.col("ad_id").isNotNull()))
    return C.order_report(C.ctr_of_events(counted.select("ad_id", is_view.alias("is_view"))), "CTR")


def ctr_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads whose daily 48-hour figures changed after they were reported, because events arrived
    late.
    """
    landed = T.event_messages(spark, tables_dir).withColumn("arrived", F.col("timestamp"))
    return C.restatements(M.decode_events(landed, [*MESSAGE_ID, "arrived"]).distinct())


def replay_repaired_events(spark: SparkSession, tables_dir: str, as_of=None, lookback=DEFAULT_LOOKBACK,
                           output_dir: str | None = None) -> DataFrame:
    """All stored events after quarantined messages were corrected and replayed.

    Writes ``events`` (everything as it first decoded), ``quarantine``,
    ``repairs`` and both click-through reports over the corrected events.  A
    second run into the same folder adds nothing.
    """
    out, messages = output_folder(spark, "replay_repaired_events", output_dir), T.event_messages(spark, tables_dir)
    append_new(M.decode_ad_events(messages), out + "/events", MESSAGE_ID)
    append_new(M.malformed_event_messages(messages), out + "/quarantine", MESSAGE_ID)
    append_new(R.repaired_events(spark.read.parquet(out + "/quarantine")), out + "/repairs", MESSAGE_ID)
    events = R.with_repairs(spark.read.parquet(out + "/events"), spark.read.parquet(out + "/repairs"))
    views, clicks = (M.events_of_topic(events, topic) for topic in ("view", "click"))
    write_version(C.ctr_report(views, clicks, as_of, lookback), out + "/ctr_report")
    write_version(C.unique_ctr_report(views, clicks, as_of, lookback), out + "/unique_ctr_report")
    return events
