"""Checks and audits of the stored view and click tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstream.functions.times import to_utc, ts_lit
from adstream.operators.ordered import chunked_last_before

EVENT_COLUMNS = ["ad_id", "timestamp", "uuid"]

QUALITY_ISSUES = ["null_ad_id", "null_timestamp", "null_uuid", "future_timestamp",
                  "before_2000", "uppercase_uuid", "duplicate_rows"]


def tagged_events(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Both tables as one, with kind "view" or "click"."""
    return (views.select(F.lit("view").alias("kind"), *EVENT_COLUMNS)
            .unionByName(clicks.select(F.lit("click").alias("kind"), *EVENT_COLUMNS)))


def archive_rows(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every row of both tables with its kind and UTC event date."""
    return tagged_events(views, clicks).select(
        "kind", F.to_date("timestamp").alias("event_date"), *EVENT_COLUMNS)


def event_quality_report(views: DataFrame, clicks: DataFrame, as_of=None) -> DataFrame:
    """Problem counts per table and issue, zero counts included (14 rows).

    One pass per table computes the per-row issues with conditional counts;
    duplicate rows come from a count of distinct rows (NULLs equal).
    """
    limit = ts_lit(to_utc(as_of))
    y2k = ts_lit(dt.datetime(2000, 1, 1))
    parts = []
    for name, df in (("ad_views", views), ("ad_clicks", clicks)):
        per_row = df.agg(
            F.count_if(F.col("ad_id").isNull()).alias("null_ad_id"),
            F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
            F.count_if(F.col("uuid").isNull()).alias("null_uuid"),
            F.count_if(F.col("timestamp") > limit).alias("future_timestamp"),
            F.count_if(F.col("timestamp") < y2k).alias("before_2000"),
            F.count_if(F.col("uuid").rlike("[\\p{Lu}]")).alias("uppercase_uuid"),
            F.count(F.lit(1)).alias("n"))
        copies = (df.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
                  .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("duplicate_rows")))
        stacked = per_row.select(F.lit(name).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(i).alias("issue"), F.col(i).cast("long").alias("rows"))
            for i in QUALITY_ISSUES[:-1]])).alias("x")).select("table_name", "x.issue", "x.rows")
        dup = copies.select(F.lit(name).alias("table_name"), F.lit("duplicate_rows").alias("issue"),
                            F.col("duplicate_rows").alias("rows"))
        parts.append(stacked.unionByName(dup))
    return parts[0].unionByName(parts[1])


def duplicate_event_rows(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Groups of exactly equal rows (NULLs equal) with two or more copies."""
    groups = (tagged_events(views, clicks).groupBy("kind", *EVENT_COLUMNS)
              .agg(F.count(F.lit(1)).alias("copies")))
    return groups.where(F.col("copies") >= 2)


def suspicious_clickers(clicks: DataFrame, min_clicks: int = 20) -> DataFrame:
    full = clicks.where(F.col("ad_id").isNotNull() & F.col("timestamp").isNotNull()
                        & F.col("uuid").isNotNull())
    per = full.groupBy("uuid", "ad_id", F.date_trunc("hour", "timestamp").alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("clicks"))
    return per.where(F.col("clicks") >= min_clicks)


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("ad_id").isNotNull() & F.col("timestamp").isNotNull()
                    & F.col("uuid").isNotNull())


def _clicks_with_last_view(views: DataFrame, clicks: DataFrame, prune: bool) -> DataFrame:
    """Complete clicks, each with the latest view of the same (ad, user) at or
    before it (``last_view``), found with a chunked as-of scan."""
    v = _complete(views).select("ad_id", "uuid", "timestamp", F.lit(0).alias("k"))
    c = _complete(clicks).select("ad_id", "uuid", "timestamp", F.lit(1).alias("k"))
    if prune:
        # only (ad, user) pairs that clicked matter; a semi-join drops the rest first
        v = v.join(c.select("ad_id", "uuid").distinct(), ["ad_id", "uuid"], "left_semi")
    # views sort before clicks at the same instant: a view at the click time counts
    merged = chunked_last_before(v.unionByName(c), ["ad_id", "uuid"], "timestamp",
                                 F.col("k") == 0, "k", "last_view")
    return merged.where(F.col("k") == 1)


def _lag_seconds(later: str, earlier: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def view_to_click_latency(views: DataFrame, clicks: DataFrame,
                          within=dt.timedelta(hours=48)) -> DataFrame:
    """Each click's latest earlier view by the same user of the same ad.

    An as-of match of clicks to views per (ad, user).  The scan is chunked by
    hour (see ``operators.ordered``), so a user hammering one ad is spread
    over many tasks.
    """
    out = _clicks_with_last_view(views, clicks, prune=True)
    lat = _lag_seconds("timestamp", "last_view")
    return (out.withColumn("latency_seconds", lat)
            .where(F.col("last_view").isNotNull()
                   & (F.col("latency_seconds") <= F.lit(within.total_seconds())))
            .select("ad_id", "timestamp", "uuid", "last_view", "latency_seconds"))


def click_without_view(views: DataFrame, clicks: DataFrame,
                       within=dt.timedelta(hours=48)) -> DataFrame:
    """Clicks with no view of the same ad by the same user in [t - 48h, t]."""
    out = _clicks_with_last_view(views, clicks, prune=True)
    matched = (F.col("last_view").isNotNull()
               & (_lag_seconds("timestamp", "last_view") <= F.lit(within.total_seconds())))
    return out.where(~matched).select("ad_id", "timestamp", "uuid")


def view_spikes(views: DataFrame, factor: float = 5.0, min_views: int = 20) -> DataFrame:
    """Hours where an ad's views reach ``factor`` x its previous-24h hourly mean.

    Views are first counted per (ad, hour); the baseline is a time-range window
    over those hourly rows, so per ad it touches at most one day of rows at a
    time.
    """
    hourly = (views.where(F.col("ad_id").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy("ad_id", F.date_trunc("hour", "timestamp").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("views")))
    secs = F.unix_seconds("hour_start")
    w = Window.partitionBy("ad_id").orderBy(secs).rangeBetween(-24 * 3600, -1)
    with_base = hourly.withColumn("baseline", F.coalesce(F.sum("views").over(w), F.lit(0)) / F.lit(24.0))
    return (with_base.where((F.col("views") >= min_views)
                            & (F.col("views") >= F.lit(float(factor)) * F.col("baseline")))
            .select("ad_id", "hour_start", "views", "baseline"))


def uuid_case_variants(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """User tokens seen in more than one letter case.

    Reports compare tokens as exact text, so an upper-cased copy of a token
    counts as another user; this lists the lower-cased tokens with two or
    more spellings and their rows in each table.
    """
    t = tagged_events(views, clicks).where(F.col("uuid").isNotNull())
    per = t.groupBy(F.lower("uuid").alias("uuid_lower")).agg(
        F.count_distinct("uuid").alias("variants"),
        F.count_if(F.col("kind") == "view").alias("view_rows"),
        F.count_if(F.col("kind") == "click").alias("click_rows"))
    return per.where(F.col("variants") >= 2)
