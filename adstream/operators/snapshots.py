"""Half-hourly snapshots of the trailing CTR reports, rebuilt for a period.

A snapshot at time t covers [t - lookback, t).  Copying every event into each
of the 96 snapshots that cover it would multiply the data 96 times, so the
job works on change points instead:

1. Events are counted per (ad, 30-minute bucket); for the distinct-user
   report each (ad, user)'s buckets are merged into maximal runs whose
   coverage intervals touch (gaps and islands).
2. Each bucket or run covers a contiguous range of snapshot times; it adds
   +n at the first and -n just after the last (a difference array).
3. A running sum per ad over its change points gives the value between
   consecutive change points, which is expanded to the snapshot grid only
   where the ad has views.

Rows per ad in steps 2-3 are bounded by the number of snapshots in the
period, so a hot ad never concentrates more than that in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstream.functions.times import DEFAULT_LOOKBACK, to_delta, to_utc, ts_lit
from adstream.operators.ctr import ratio

DEFAULT_STEP = dt.timedelta(minutes=30)
_EPOCH = dt.datetime(1970, 1, 1)


def _seconds(t: dt.datetime) -> int:
    return int((t - _EPOCH).total_seconds())


def _bucket(ts: Column, step_s: int) -> Column:
    return (F.floor(F.unix_micros(ts) / F.lit(step_s * 1_000_000)) * F.lit(step_s)).cast("long")


def snapshot_grid_check(start: dt.datetime, end: dt.datetime, step: dt.timedelta,
                        lookback: dt.timedelta) -> None:
    if end < start:
        raise ValueError("start must not be after end")
    s = int(step.total_seconds())
    if _seconds(start) % s or _seconds(end) % s:
        raise ValueError("start and end must lie on step boundaries")
    if int(lookback.total_seconds()) % s:
        raise ValueError("lookback must be a whole number of steps")


def snapshot_series(views: DataFrame, clicks: DataFrame, start, end,
                    step=DEFAULT_STEP, lookback=DEFAULT_LOOKBACK,
                    distinct: bool = False) -> DataFrame:
    """Per (snapshot_time, ad_id): view rows, click rows and, when ``distinct``,
    distinct viewers and clickers, for every snapshot where the ad has views."""
    start, end = to_utc(start), to_utc(end)
    step, lookback = to_delta(step), to_delta(lookback)
    snapshot_grid_check(start, end, step, lookback)
    step_s, look_s = int(step.total_seconds()), int(lookback.total_seconds())
    s0, s1 = _seconds(start), _seconds(end)

    rng = ((F.col("timestamp") >= ts_lit(start - lookback)) & (F.col("timestamp") < ts_lit(end)))
    v = views.where(rng).select("ad_id", "uuid", F.lit(True).alias("is_view"),
                                _bucket(F.col("timestamp"), step_s).alias("b"))
    c = (clicks.where(rng & F.col("ad_id").isNotNull())
         .select("ad_id", "uuid", F.lit(False).alias("is_view"),
                 _bucket(F.col("timestamp"), step_s).alias("b")))
    events = v.unionByName(c)

    def covered(first_b: Column, last_b: Column):
        lo = F.greatest(first_b + F.lit(step_s), F.lit(s0))
        hi = F.least(last_b + F.lit(look_s), F.lit(s1))
        return lo, hi

    measures = ["view_rows", "click_rows"] + (["viewers", "clickers"] if distinct else [])

    def as_deltas(df: DataFrame, lo: Column, hi: Column, weights: dict) -> DataFrame:
        df = df.select("ad_id", lo.alias("lo"), hi.alias("hi"),
                       *[w.alias(m) for m, w in weights.items()]).where(F.col("lo") <= F.col("hi"))
        fill = [F.lit(0).cast("long").alias(m) for m in measures if m not in weights]
        up = df.select("ad_id", F.col("lo").alias("t"),
                       *[F.col(m).alias(m) for m in weights], *fill)
        down = df.select("ad_id", (F.col("hi") + F.lit(step_s)).alias("t"),
                         *[(-F.col(m)).alias(m) for m in weights], *fill)
        return up.unionByName(down)

    rows = events.groupBy("ad_id", "b").agg(
        F.count_if(F.col("is_view")).alias("vr"), F.count_if(~F.col("is_view")).alias("cr"))
    lo, hi = covered(F.col("b"), F.col("b"))
    parts = [as_deltas(rows, lo, hi, {"view_rows": F.col("vr"), "click_rows": F.col("cr")})]

    if distinct:
        users = events.where(F.col("uuid").isNotNull()).select("ad_id", "is_view", "uuid", "b").distinct()
        w = Window.partitionBy("ad_id", "is_view", "uuid").orderBy("b")
        gap = F.coalesce((F.col("b") - F.lag("b").over(w)) > F.lit(look_s), F.lit(True))
        runs = (users.withColumn("run", F.sum(gap.cast("int")).over(w))
                .groupBy("ad_id", "is_view", "uuid", "run")
                .agg(F.min("b").alias("first_b"), F.max("b").alias("last_b")))
        lo, hi = covered(F.col("first_b"), F.col("last_b"))
        one = F.lit(1).cast("long")
        zero = F.lit(0).cast("long")
        parts.append(as_deltas(runs, lo, hi, {
            "viewers": F.when(F.col("is_view"), one).otherwise(zero),
            "clickers": F.when(F.col("is_view"), zero).otherwise(one)}))

    deltas = parts[0]
    for p in parts[1:]:
        deltas = deltas.unionByName(p)
    changes = deltas.groupBy("ad_id", "t").agg(*[F.sum(m).alias(m) for m in measures])
    w = Window.partitionBy("ad_id").orderBy("t")
    running = changes.select(
        "ad_id", "t",
        F.lead("t").over(w).alias("next_t"),
        *[F.sum(m).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(m) for m in measures])
    live = running.where((F.col("view_rows") > 0) & (F.col("t") <= F.lit(s1)))
    last = F.least(F.coalesce(F.col("next_t"), F.lit(s1 + step_s)) - F.lit(step_s), F.lit(s1))
    expanded = live.withColumn("s", F.explode(F.sequence(F.col("t"), last, F.lit(step_s))))
    return expanded.select(F.timestamp_seconds("s").alias("snapshot_time"), "ad_id",
                           *measures)


def ctr_snapshots(views: DataFrame, clicks: DataFrame, start, end,
                  step=DEFAULT_STEP, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    s = snapshot_series(views, clicks, start, end, step, lookback, distinct=False)
    count_click = F.when(F.col("click_rows") > 0, F.col("click_rows"))
    return s.select("snapshot_time", "ad_id", F.col("view_rows").alias("count_view"),
                    count_click.alias("count_click"),
                    ratio(count_click, F.col("view_rows")).alias("CTR"))


def unique_ctr_snapshots(views: DataFrame, clicks: DataFrame, start, end,
                         step=DEFAULT_STEP, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    s = snapshot_series(views, clicks, start, end, step, lookback, distinct=True)
    clickers = F.when(F.col("click_rows") > 0, F.col("clickers"))
    return s.select("snapshot_time", "ad_id",
                    F.col("viewers").alias("count_unique_uuid_view"),
                    clickers.alias("count_unique_uuid_click"),
                    ratio(clickers, F.col("viewers")).alias("CTR_unique_uuid"))
