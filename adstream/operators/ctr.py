"""Click-through-rate reports over the view and click tables.

A view drives a report row; clicks only fill it.  Both tables are reduced to
one row per ad before anything is combined: the two inputs are tagged and
unioned so that a single hash aggregation (with map-side partial
aggregation) produces both counts, a left-outer match of clicks to views
without a join.  Clicks with a NULL ad never match, so they are dropped
before the union.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstream.functions.times import DEFAULT_LOOKBACK, cutoff, to_utc, ts_lit

CTR_COLUMNS = ["ad_id", "count_view", "count_click", "CTR"]
UNIQUE_COLUMNS = ["ad_id", "count_unique_uuid_view", "count_unique_uuid_click",
                  "CTR_unique_uuid"]


def since(events: DataFrame, start: dt.datetime) -> DataFrame:
    """Rows at or after ``start``; NULL times drop; no upper bound.

    On a table partitioned by ``event_date`` (the UTC date of the event, as
    written by the archive job) the implied ``event_date >= date(start)``
    is added, so only the partitions of the window are listed and read.
    """
    out = events.where(F.col("timestamp") >= ts_lit(start))
    if "event_date" in events.columns:
        out = out.where(F.col("event_date") >= F.lit(start.date()))
    return out


def recent_events(views: DataFrame, clicks: DataFrame, as_of=None,
                  lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """View and click rows at or after the cutoff, tagged with their kind."""
    start = cutoff(as_of, lookback)
    cols = ["ad_id", "timestamp", "uuid"]
    return (since(views, start).select(F.lit("view").alias("kind"), *cols)
            .unionByName(since(clicks, start).select(F.lit("click").alias("kind"), *cols)))


def counts_by_ad(events: DataFrame, name: str, distinct: bool = False) -> DataFrame:
    """Rows per ad, or distinct non-NULL uuids per ad; NULL ad is one group."""
    agg = F.count_distinct("uuid") if distinct else F.count(F.lit(1))
    return events.groupBy("ad_id").agg(agg.alias(name))


def _tagged(views: DataFrame, clicks: DataFrame, cols: list[str]) -> DataFrame:
    v = views.select(*cols, F.lit(True).alias("is_view"))
    c = clicks.where(F.col("ad_id").isNotNull()).select(*cols, F.lit(False).alias("is_view"))
    return v.unionByName(c)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; 0.0 when either is NULL or den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def order_report(report: DataFrame, ratio_col: str) -> DataFrame:
    return report.orderBy(F.col(ratio_col).desc(), F.col("ad_id").asc_nulls_last())


def ctr(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """views, clicks and clicks/views per viewed ad (inputs already filtered)."""
    return ctr_of_events(_tagged(views, clicks, ["ad_id"]))


def ctr_of_events(tagged: DataFrame) -> DataFrame:
    """The same from one table of events with ``is_view``; it holds no clicks with a NULL ad."""
    per_ad = tagged.groupBy("ad_id").agg(
        F.count_if(F.col("is_view")).alias("count_view"),
        F.count_if(~F.col("is_view")).alias("clicks"))
    return (per_ad.where(F.col("count_view") > 0)
            .select("ad_id", "count_view",
                    F.when(F.col("clicks") > 0, F.col("clicks")).alias("count_click"))
            .withColumn("CTR", ratio(F.col("count_click"), F.col("count_view"))))


def unique_ctr(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct clickers / distinct viewers per viewed ad (inputs already filtered).

    Rows are first reduced to distinct (ad, kind, uuid) — NULL uuid kept as a
    marker that the ad has rows — and then counted per ad, so a hot ad is
    spread over many tasks in the first step and arrives pre-counted in the
    second.
    """
    tagged = _tagged(views, clicks, ["ad_id", "uuid"]).distinct()
    per_ad = tagged.groupBy("ad_id").agg(
        F.count_if(F.col("is_view")).alias("view_rows"),
        F.count(F.when(F.col("is_view"), F.col("uuid"))).alias("count_unique_uuid_view"),
        F.count_if(~F.col("is_view")).alias("click_rows"),
        F.count(F.when(~F.col("is_view"), F.col("uuid"))).alias("clickers"))
    return (per_ad.where(F.col("view_rows") > 0)
            .select("ad_id", "count_unique_uuid_view",
                    F.when(F.col("click_rows") > 0, F.col("clickers"))
                    .alias("count_unique_uuid_click"))
            .withColumn("CTR_unique_uuid",
                        ratio(F.col("count_unique_uuid_click"),
                              F.col("count_unique_uuid_view"))))


def ctr_report(views: DataFrame, clicks: DataFrame, as_of=None,
               lookback=DEFAULT_LOOKBACK) -> DataFrame:
    start = cutoff(as_of, lookback)
    return order_report(ctr(since(views, start), since(clicks, start)), "CTR")


def unique_ctr_report(views: DataFrame, clicks: DataFrame, as_of=None,
                      lookback=DEFAULT_LOOKBACK) -> DataFrame:
    start = cutoff(as_of, lookback)
    return order_report(unique_ctr(since(views, start), since(clicks, start)),
                        "CTR_unique_uuid")


def top_n(report: DataFrame, ratio_col: str, n: int = 500) -> DataFrame:
    """The first n rows of a report in its total order, ranked 1..n.

    ``limit`` after ``orderBy`` plans as a top-n (TakeOrderedAndProject): each
    task keeps n rows, so only n rows per task reach the final step.
    """
    order = [F.col(ratio_col).desc(), F.col("ad_id").asc_nulls_last()]
    top = report.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *report.columns).orderBy("rank")


def smoothed_ctr_top(views: DataFrame, clicks: DataFrame, as_of=None,
                     lookback=DEFAULT_LOOKBACK, prior_clicks: float = 1.0,
                     prior_views: float = 50.0, n: int = 100) -> DataFrame:
    """Top ads by (clicks + a) / (views + b) over the lookback window."""
    start = cutoff(as_of, lookback)
    v = since(views, start).where(F.col("ad_id").isNotNull())
    tagged = _tagged(v, since(clicks, start), ["ad_id"])
    per_ad = (tagged.groupBy("ad_id")
              .agg(F.count_if(F.col("is_view")).alias("views"),
                   F.count_if(~F.col("is_view")).alias("clicks"))
              .where(F.col("views") > 0))
    scored = per_ad.withColumn(
        "smoothed_ctr",
        (F.col("clicks") + F.lit(float(prior_clicks)))
        / (F.col("views") + F.lit(float(prior_views))))
    order = [F.col("smoothed_ctr").desc(), F.col("ad_id").asc()]
    top = scored.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "ad_id", "views", "clicks", "smoothed_ctr").orderBy("rank"))


def ctr_trend(views: DataFrame, clicks: DataFrame, as_of=None,
              window=DEFAULT_LOOKBACK) -> DataFrame:
    """Each ad's CTR in [as_of-48h, as_of) against [as_of-96h, as_of-48h)."""
    end = to_utc(as_of)
    mid = end - window
    start = mid - window
    cols = ["ad_id", "timestamp"]
    rng = (F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end))
    tagged = _tagged(views.where(rng & F.col("ad_id").isNotNull()),
                     clicks.where(rng), cols)
    now = F.col("timestamp") >= ts_lit(mid)
    per_ad = tagged.groupBy("ad_id").agg(
        F.count_if(F.col("is_view") & now).alias("views_now"),
        F.count_if(~F.col("is_view") & now).alias("clicks_now"),
        F.count_if(F.col("is_view") & ~now).alias("views_prev"),
        F.count_if(~F.col("is_view") & ~now).alias("clicks_prev"))
    out = (per_ad.where((F.col("views_now") > 0) | (F.col("views_prev") > 0))
           .withColumn("ctr_now", F.try_divide(F.col("clicks_now").cast("double"), F.col("views_now")))
           .withColumn("ctr_prev", F.try_divide(F.col("clicks_prev").cast("double"), F.col("views_prev"))))
    return out.select("ad_id", "views_now", "clicks_now", "ctr_now", "views_prev",
                      "clicks_prev", "ctr_prev",
                      (F.col("ctr_now") - F.col("ctr_prev")).alias("ctr_change"))


def _by_time_and_ad(views: DataFrame, clicks: DataFrame, time_expr) -> DataFrame:
    cols = ["ad_id", "timestamp"]
    tagged = _tagged(views.where(F.col("timestamp").isNotNull()),
                     clicks.where(F.col("timestamp").isNotNull()), cols)
    return tagged.withColumn("t", time_expr(F.col("timestamp")))


def daily_ctr_by_ad(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """views, clicks and ctr per ad and UTC day over all history."""
    v = views.where(F.col("ad_id").isNotNull())
    tagged = _by_time_and_ad(v, clicks, F.to_date)
    per = tagged.groupBy(F.col("t").alias("event_date"), "ad_id").agg(
        F.count_if(F.col("is_view")).alias("views"),
        F.count_if(~F.col("is_view")).alias("clicks"))
    return per.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"), F.col("views")))


def hourly_ctr_profile(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Site-wide views, clicks and ctr by UTC hour of day."""
    cols = ["timestamp"]
    v = views.where(F.col("timestamp").isNotNull()).select(*cols, F.lit(True).alias("is_view"))
    c = clicks.where(F.col("timestamp").isNotNull()).select(*cols, F.lit(False).alias("is_view"))
    per = (v.unionByName(c).groupBy(F.hour("timestamp").cast("int").alias("hour_of_day"))
           .agg(F.count_if(F.col("is_view")).alias("views"),
                F.count_if(~F.col("is_view")).alias("clicks")))
    return per.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"), F.col("views")))


def restatements(decoded: DataFrame) -> DataFrame:
    """Daily 48-hour figures that late events changed after they were reported.

    ``decoded`` holds one event per message with ``arrived``, its broker time.
    A report is made at every midnight over the 48 hours before it, so each
    event belongs to the reports of the next two midnights.
    """
    events = decoded.where(F.col("ad_id").isNotNull() & F.col("timestamp").isNotNull()
                           & F.col("topic").isin("view", "click"))
    day = F.date_trunc("day", "timestamp")
    in_reports = events.select("topic", "ad_id", "arrived", F.explode(F.array(
        *[day + F.expr(f"INTERVAL {n} DAYS") for n in (1, 2)])).alias("report_time"))
    view, known = F.col("topic") == "view", F.col("arrived") < F.col("report_time")
    counts = in_reports.groupBy("report_time", "ad_id").agg(
        F.count_if(view & known).alias("views_reported"), F.count_if(~view & known).alias("clicks_reported"),
        F.count_if(view).alias("views_final"), F.count_if(~view).alias("clicks_final"))
    changed = ((F.col("views_reported") != F.col("views_final")) | (F.col("clicks_reported") != F.col("clicks_final")))

    def share(kind: str) -> Column:
        return F.try_divide(F.col(f"clicks_{kind}").cast("double"), F.col(f"views_{kind}")).alias(f"ctr_{kind}")
    return counts.where(changed).select(
        "report_time", "ad_id", "views_reported", "clicks_reported", share("reported"),
        "views_final", "clicks_final", share("final"))
