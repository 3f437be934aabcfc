"""Landed click and view messages: decoding, quarantine and ingestion health.

A message is identified by (topic, partition, offset); a redelivery repeats
all seven envelope columns.  Decoding never drops a message: a payload that
is not a JSON object gives NULL fields, and ``reject_reason`` names the first
problem for the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstream.functions import json_values as J
from adstream.sources.schemas import MESSAGE_ID
from adstream.sources.tables import distinct_messages


def payload(value: Column) -> Column:
    """The message value (UTF-8 bytes) parsed as JSON, NULL when not JSON."""
    return J.parse(value.cast("string"))


def parsed(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the parsed payload ``_v`` and ``_obj`` (it is a
    JSON object).

    Later expressions only read fields.  The one-element ``inline`` keeps it
    so: the optimiser would copy the parse into every use within a filter, but
    moves no filter on its output below it.
    """
    text = F.col("value").cast("string")
    return (messages.select(*keep, text.alias("_text"))
            .select(*keep, J.parse(F.col("_text")).alias("_v"),
                    J.text_is_object(F.col("_text")).alias("_starts_obj"))
            .select(*keep, F.inline(F.array(F.struct(
                "_v", (F.col("_v").isNotNull() & F.col("_starts_obj")).alias("_obj"))))))


def event_fields(v: Column, obj: Column) -> list[Column]:
    """ad_id, timestamp, uuid of a parsed event payload; NULL where undecodable."""
    return [F.when(obj, J.int32_field(v, "ad_id")).alias("ad_id"),
            F.when(obj, J.event_timestamp(v, "timestamp")).alias("timestamp"),
            F.when(obj, J.string_field(v, "uuid")).alias("uuid")]


def decode_events(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed event row per message row, keeping the ``keep`` envelope columns."""
    keep = keep or []
    return parsed(messages, keep).select(*keep, *event_fields(F.col("_v"), F.col("_obj")))


def decode_ad_events(messages: DataFrame) -> DataFrame:
    """One decoded row per distinct message, with its coordinates."""
    return decode_events(distinct_messages(messages), MESSAGE_ID)


def reject_reason(value: Column, v: Column, obj: Column) -> Column:
    """First reason a message does not decode into a complete event, else NULL
    (``v`` and ``obj`` as made by ``parsed``)."""
    return (F.when(value.isNull(), F.lit("no_value"))
            .when(~obj, F.lit("not_json"))
            .when(J.int32_field(v, "ad_id").isNull(), F.lit("ad_id"))
            .when(J.event_timestamp(v, "timestamp").isNull(), F.lit("timestamp"))
            .when(J.string_field(v, "uuid").isNull(), F.lit("uuid")))


def with_reject_reason(messages: DataFrame, keep: list[str]) -> DataFrame:
    p = parsed(messages, list(dict.fromkeys([*keep, "value"])))
    return p.select(*keep, reject_reason(F.col("value"), F.col("_v"), F.col("_obj")).alias("reason"))


def malformed_event_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages that do not decode, with their value and the first reason.

    The reason depends only on the payload and copies are identical, so it is
    computed per delivery and the failing rows alone are deduplicated: only
    malformed messages reach the shuffle.
    """
    checked = with_reject_reason(messages, [*MESSAGE_ID, "value"])
    return checked.where(F.col("reason").isNotNull()).dropDuplicates(MESSAGE_ID)


def dedupe_redelivered(messages: DataFrame) -> DataFrame:
    return distinct_messages(messages)


def late_event_messages(messages: DataFrame, max_lag_seconds: float = 600.0) -> DataFrame:
    """Messages whose payload time lags the broker time by more than max_lag."""
    p = parsed(distinct_messages(messages).withColumnRenamed("timestamp", "broker_time"),
               MESSAGE_ID + ["broker_time"])
    decoded = p.select(*MESSAGE_ID, "broker_time",
                       F.when(F.col("_obj"), J.event_timestamp(F.col("_v"), "timestamp"))
                       .alias("event_time"))
    lag = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (decoded.withColumn("lag_seconds", lag)
            .where(F.col("event_time").isNotNull() & (F.col("lag_seconds") > F.lit(float(max_lag_seconds))))
            .select(*MESSAGE_ID, "event_time", "broker_time", "lag_seconds"))


def ingest_volume_by_hour(messages: DataFrame) -> DataFrame:
    """Per topic and broker hour: deliveries, messages, redeliveries, malformed.

    Deliveries are counted on the raw rows and messages on the deduplicated
    rows (copies share the broker time, so they fall in the same hour); both
    are hash aggregations with map-side partial counts, joined on
    (topic, hour), which has one row per topic and hour.
    """
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    deliveries = messages.groupBy("topic", hour).agg(F.count(F.lit(1)).alias("deliveries"))
    distinct = with_reject_reason(distinct_messages(messages).select("topic", hour, "value"),
                                  ["topic", "hour"]).select(
        "topic", "hour", F.col("reason").isNotNull().alias("bad"))
    per_hour = distinct.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("bad").alias("malformed"))
    return (deliveries.join(per_hour, ["topic", "hour"])
            .select("topic", "hour", "deliveries", "messages",
                    (F.col("deliveries") - F.col("messages")).alias("redelivered"), "malformed"))


def events_of_topic(decoded: DataFrame, topic: str) -> DataFrame:
    return decoded.where(F.col("topic") == topic).select("ad_id", "timestamp", "uuid")
