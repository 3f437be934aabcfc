"""Ordered per-key scans that stay exact when one key holds most of the rows.

A window partitioned only by a key (a user, an ad and user, a listing code)
puts all of that key's rows in one task.  Here each key's timeline is cut
into chunks (an hour, a day): the window runs within (key, chunk), and what
a row needs from earlier chunks (the previous row, the latest earlier event)
comes from a per-chunk summary carried forward with a window over the
summaries, which have one row per non-empty chunk.  A hot key is therefore
spread over as many tasks as it has chunks, and the result is the same as
one window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR


def chunk_of(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-long chunk holding ``ts`` (monotone in ts)."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def chunked_lag(df: DataFrame, keys: list[str], ts: str, order: list[str], value: str,
                out: str, chunk_seconds: int = DAY) -> DataFrame:
    """``out`` = ``value`` of the previous row of the same key in ``order``.

    ``order`` must start with the timestamp column ``ts`` that defines chunks.
    """
    df = df.withColumn("_chunk", chunk_of(F.col(ts), chunk_seconds))
    part = keys + ["_chunk"]
    w = Window.partitionBy(*part).orderBy(*order)
    local = df.withColumn("_prev", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    key = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    last = df.groupBy(*part).agg(F.max(F.struct(*key, F.col(value).alias("_v"))).alias("_last"))
    carry = last.select(*part, F.lag(F.col("_last")["_v"]).over(
        Window.partitionBy(*keys).orderBy("_chunk")).alias("_carry"))
    joined = local.join(carry, part, "left")
    return (joined.withColumn(out, F.when(F.col("_rn") == 1, F.col("_carry"))
                              .otherwise(F.col("_prev")))
            .drop("_chunk", "_prev", "_rn", "_carry"))


def chunked_last_before(df: DataFrame, keys: list[str], ts: str, is_source: Column,
                        tie: str, out: str, chunk_seconds: int = HOUR) -> DataFrame:
    """``out`` = the latest ``ts`` of a source row of the same key at or before
    each row (rows ordered by (ts, tie); sources must sort first at equal ts)."""
    df = df.withColumn("_src", is_source).withColumn("_chunk", chunk_of(F.col(ts), chunk_seconds))
    part = keys + ["_chunk"]
    w = (Window.partitionBy(*part).orderBy(ts, tie)
         .rowsBetween(Window.unboundedPreceding, 0))
    local = df.withColumn("_local", F.max(F.when(F.col("_src"), F.col(ts))).over(w))
    summary = df.groupBy(*part).agg(F.max(F.when(F.col("_src"), F.col(ts))).alias("_m"))
    ws = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, F.max("_m").over(ws).alias("_carry"))
    return (local.join(carry, part, "left")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_src", "_chunk", "_local", "_carry"))


def chunked_first_after(df: DataFrame, keys: list[str], ts: str, is_target: Column,
                        tie: str, out: str, chunk_seconds: int = HOUR) -> DataFrame:
    """``out`` = the earliest ``ts`` of a target row of the same key at or after
    each row (rows ordered by (ts, tie); targets must sort last at equal ts)."""
    df = df.withColumn("_tgt", is_target).withColumn("_chunk", chunk_of(F.col(ts), chunk_seconds))
    part = keys + ["_chunk"]
    w = (Window.partitionBy(*part).orderBy(ts, tie)
         .rowsBetween(0, Window.unboundedFollowing))
    local = df.withColumn("_local", F.min(F.when(F.col("_tgt"), F.col(ts))).over(w))
    summary = df.groupBy(*part).agg(F.min(F.when(F.col("_tgt"), F.col(ts))).alias("_m"))
    ws = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(*part, F.min("_m").over(ws).alias("_carry"))
    return (local.join(carry, part, "left")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_tgt", "_chunk", "_local", "_carry"))


def chunked_latest(df: DataFrame, keys: list[str], ts: str, is_source: Column, row: str, out: str,
                   chunk_seconds: int = HOUR) -> DataFrame:
    """``out`` = the struct ``row`` of the latest source row of the same key at or before each row.

    A key has at most one source row at any time ``ts``.
    """
    df = df.withColumn("_chunk", chunk_of(F.col(ts), chunk_seconds))
    part = keys + ["_chunk"]
    source = F.when(is_source, F.struct(F.col(ts).alias("at"), F.col(row).alias("row")))
    w = Window.partitionBy(*part).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_local", F.max_by(source["row"], source["at"]).over(w))
    summary = df.groupBy(*part).agg(F.max_by(source["row"], source["at"]).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, F.last("_last", ignorenulls=True).over(ws).alias("_carry"))
    return (local.join(carry, part, "left").withColumn(out, F.coalesce("_local", "_carry"))
            .drop("_chunk", "_local", "_carry"))
