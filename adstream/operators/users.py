"""Per-user activity over both event tables (uuid compared as exact text)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstream.functions.times import to_delta
from adstream.operators.ordered import HOUR, chunk_of


def _tagged(views: DataFrame, clicks: DataFrame) -> DataFrame:
    cols = ["ad_id", "timestamp", "uuid"]
    return (views.select(*cols, F.lit(True).alias("is_view"))
            .unionByName(clicks.select(*cols, F.lit(False).alias("is_view"))))


def user_activity_summary(views: DataFrame, clicks: DataFrame) -> DataFrame:
    t = _tagged(views, clicks).where(F.col("uuid").isNotNull())
    return t.groupBy("uuid").agg(
        F.count_if("is_view").alias("views"),
        F.count_if(~F.col("is_view")).alias("clicks"),
        F.count_distinct(F.when(F.col("is_view"), F.col("ad_id"))).alias("ads_viewed"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def user_sessions(views: DataFrame, clicks: DataFrame,
                  gap: str | dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Sessions per user: a new one starts after more than ``gap`` of silence.

    Each user's events are cut into hourly chunks (see ``operators.ordered``):
    within a chunk a window finds each event's predecessor, and the first
    event of a chunk takes the last event time of the user's previous
    non-empty chunk.  A session is named by its start time, which an event
    finds the same way (latest start at or before it, in its chunk or carried
    from earlier chunks).  Sessions are then plain group-by keys, so a user
    with most of the traffic is spread over many tasks.
    """
    gap_us = F.lit(int(to_delta(gap).total_seconds() * 1_000_000))
    t = (_tagged(views, clicks).where(F.col("uuid").isNotNull() & F.col("timestamp").isNotNull())
         .withColumn("_chunk", chunk_of(F.col("timestamp"), HOUR)))
    part = ["uuid", "_chunk"]
    w = Window.partitionBy(*part).orderBy("timestamp")
    us = F.unix_micros("timestamp")
    local = (t.withColumn("_prev", F.lag(us).over(w))
             .withColumn("_rn", F.row_number().over(w)))
    inner_start = (F.col("_rn") > 1) & (us - F.col("_prev") > gap_us)
    # per chunk: first and last event, and its last start not at the chunk's first event
    summary = local.groupBy(*part).agg(
        F.min(us).alias("_first"), F.max(us).alias("_last"),
        F.max(F.when(inner_start, us)).alias("_inner_start"))
    by_user = Window.partitionBy("uuid").orderBy("_chunk")
    carried = summary.withColumn("_carry_last", F.lag("_last").over(by_user))
    first_starts = F.col("_carry_last").isNull() | (F.col("_first") - F.col("_carry_last") > gap_us)
    carried = (carried.withColumn("_chunk_start", F.coalesce(
        "_inner_start", F.when(first_starts, F.col("_first"))))
        .withColumn("_carry_start", F.max("_chunk_start").over(
            by_user.rowsBetween(Window.unboundedPreceding, -1))))
    joined = local.join(carried.select(*part, "_carry_last", "_carry_start"), part, "left")
    starts = F.when(F.col("_rn") == 1,
                    F.col("_carry_last").isNull() | (us - F.col("_carry_last") > gap_us)
                    ).otherwise(us - F.col("_prev") > gap_us)
    upto = w.orderBy("timestamp", "_rn").rowsBetween(Window.unboundedPreceding, 0)
    sessions = joined.withColumn("_session", F.coalesce(
        F.max(F.when(starts, us)).over(upto), F.col("_carry_start")))
    return sessions.groupBy("uuid", "_session").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("is_view").alias("views"),
        F.count_if(~F.col("is_view")).alias("clicks"),
        F.count_distinct("ad_id").alias("ads")).drop("_session")


def daily_active_users(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct viewers, clickers and users per UTC day.

    Rows are reduced to one per (day, user) with map-side partial aggregation,
    then counted per day.
    """
    t = _tagged(views, clicks).where(F.col("uuid").isNotNull() & F.col("timestamp").isNotNull())
    per_user = t.groupBy(F.to_date("timestamp").alias("event_date"), "uuid").agg(
        F.max("is_view").alias("viewed"), F.max(~F.col("is_view")).alias("clicked"))
    return per_user.groupBy("event_date").agg(
        F.count_if("viewed").alias("viewers"),
        F.count_if("clicked").alias("clickers"),
        F.count(F.lit(1)).alias("users"))


def user_return_rate(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per first-active-day cohort: users, returns the next day and within 7 days."""
    t = _tagged(views, clicks).where(F.col("uuid").isNotNull() & F.col("timestamp").isNotNull())
    days = t.select("uuid", F.to_date("timestamp").alias("d")).distinct()
    cohort = F.min("d").over(Window.partitionBy("uuid"))
    with_cohort = days.withColumn("cohort_date", cohort)
    offset = F.date_diff("d", "cohort_date")
    per_user = with_cohort.groupBy("uuid", "cohort_date").agg(
        F.max(offset == 1).alias("next_day"),
        F.max(offset.between(1, 7)).alias("week"))
    return per_user.groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("next_day").alias("returned_next_day"),
        F.count_if("week").alias("returned_7d"))
