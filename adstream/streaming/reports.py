"""Click-through reports made every half hour while messages arrive.

The report of time t counts the events that arrived before t and happened at
most 48 hours before it.  So an event counts in a range of report times, and a
user counts for an ad in the ranges of all their events taken together.  Each
micro-batch stores where such ranges begin and end, as changes to the ads'
counts.  New reports start from the last one and apply the changes since: what
arrived is added, what expired is taken off.

Messages that land after later ones were reported change earlier reports; then
these are made again, from the first that changes, and replace the old ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from adstream.functions.times import DEFAULT_LOOKBACK
from adstream.operators import messages as M
from adstream.operators.ctr import ratio
from adstream.operators.ranges import join_ranges
from adstream.sources import schemas
from adstream.sources.tables import folder_exists, read_stream
from adstream.streaming.events import run_once
from adstream.streaming.segments import Segments
from adstream.streaming.sinks import BATCH

STEP = int(dt.timedelta(minutes=30).total_seconds())
DAY = int(dt.timedelta(days=1).total_seconds())
LOOKBACK = int(DEFAULT_LOOKBACK.total_seconds())
USER = ["ad_id", "is_view", "uuid"]
MEASURES = ["view_rows", "click_rows", "viewers", "clickers"]


SPANS = StructType([StructField("ad_id", IntegerType()), StructField("is_view", BooleanType()), StructField("uuid", StringType()),
                    StructField("first", LongType()), StructField("last", LongType())])
CHANGES = StructType([StructField("ad_id", IntegerType()), *[StructField(c, LongType()) for c in ("at", *MEASURES)]])
REPORTED = StructType([StructField("due", LongType())])
MADE = StructType([StructField("at", LongType()), StructField(BATCH, LongType())])


def _date(at: int) -> dt.date:
    return dt.datetime.fromtimestamp(at, dt.timezone.utc).date()


def _half_hour(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / (STEP * 1_000_000)) * STEP


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("ad_id", "at").agg(*[F.sum(m).alias(m) for m in MEASURES])


def _newest(reports: DataFrame) -> DataFrame:
    """Each report's time, and the newest batch that made it."""
    return reports.groupBy("at").agg(F.max(BATCH).alias(BATCH))


def spans(events: DataFrame) -> DataFrame:
    """The ``first`` and ``last`` report, in seconds, that counts each event of topics view and click."""
    is_view = F.col("topic") == "view"
    return (events.where(is_view | ((F.col("topic") == "click") & F.col("ad_id").isNotNull()))
            .select("ad_id", is_view.alias("is_view"), "uuid", (_half_hour(F.col("arrived")) + STEP).alias("first"),
                    (_half_hour(F.col("timestamp")) + LOOKBACK).alias("last"))
            .where("first <= last"))


def _changes(ranges: DataFrame, measures: tuple[str, str], sign: int = 1) -> DataFrame:
    """Where the ranges begin and end, as additions to the measures of views and clicks."""
    ends = ranges.select("ad_id", "is_view", F.inline(F.array(
        F.struct(F.col("first").alias("at"), F.lit(sign).alias("n")),
        F.struct((F.col("last") + STEP).alias("at"), F.lit(-sign).alias("n")))))
    counted = {m: F.when(F.col("is_view") == (m == measures[0]), F.col("n")).otherwise(0) for m in measures}
    return ends.select("ad_id", "at", *[counted.get(m, F.lit(0)).cast("long").alias(m) for m in MEASURES])


def _runs(changes: DataFrame, due: int) -> DataFrame:
    """Every ad's counts from its first change until ``due``, with the half hours ``at`` .. ``until`` that have them."""
    order = Window.partitionBy("ad_id").orderBy("at")
    running = _summed(changes).select(
        "ad_id", "at", F.least(F.lead("at", 1, due + STEP).over(order) - STEP, F.lit(due)).alias("until"),
        *[F.sum(m).over(order).alias(m) for m in MEASURES])
    return running.where((F.col("at") <= due) & ((F.col("view_rows") != 0) | (F.col("click_rows") != 0)))


def _half_hours(runs: DataFrame, first: int, last: int) -> DataFrame:
    """The runs' counts at each half hour from ``first`` to ``last``."""
    begin, end = F.greatest("at", F.lit(first).cast("long")), F.least("until", F.lit(last).cast("long"))
    return (runs.where((F.col("at") <= last) & (F.col("until") >= first))
            .select("ad_id", *MEASURES, F.explode(F.sequence(begin, end, F.lit(STEP).cast("long"))).alias("at")))


class ScheduledReports:
    """The stored reports under ``out_dir``, and the state from which the next ones are made."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.path = spark, out_dir + "/reports"
        self.users = Segments(spark, out_dir + "/user_spans", SPANS, lambda s: join_ranges(s, USER, STEP))
        self.changes = Segments(spark, out_dir + "/changes", CHANGES, _summed)
        self.reported = Segments(spark, out_dir + "/reported", REPORTED, lambda r: r.agg(F.max("due").alias("due")))
        self.made = Segments(spark, out_dir + "/made", MADE, _newest)

    def _counts(self, at: int | None = None) -> DataFrame:
        """The counts of every report, or of the one ``at`` a time, as the newest batch that made it has them."""
        stored = self.spark.read.parquet(self.path)
        if at is not None:
            stored = stored.where((F.col("report_date") == _date(at)) & (F.col("at") == at))
        # one row a half hour; reports of a folder that has no such table yet are looked through
        newest = self.made.read() if self.made.last_batch() >= 0 else _newest(stored)
        return stored.join(newest, ["at", BATCH]).select("ad_id", "at", *MEASURES)

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Count new messages and make the reports that are due by then or have changed."""
        events = M.decode_events(messages.withColumn("arrived", F.col("timestamp")), ["topic", "arrived"])
        new = spans(events).persist()
        newest = messages.agg(F.max(_half_hour(F.col("timestamp")) + STEP)).first()[0]
        last = self.reported.before(batch_id).agg(F.max("due")).first()[0]
        if newest is None:
            return
        due = max(newest, last or newest)
        people = join_ranges(new.where("uuid is not null").distinct(), USER, STEP).persist()
        # spans that ended before the new ones begin stay as they are
        begin = people.agg(F.min("first")).first()[0]
        known = self.users.before(batch_id).where(F.col("last") >= (begin or 0) - STEP)
        same = [F.col(f"known.{c}").eqNullSafe(F.col(f"new.{c}")) for c in USER]
        touched = join_ranges(known.alias("known").join(people.select(USER).distinct().alias("new"), same, "left_semi"), USER, STEP)
        together = join_ranges(touched.unionByName(people), USER, STEP)
        changes = _summed(_changes(new, ("view_rows", "click_rows"))
                          .unionByName(_changes(together, ("viewers", "clickers")))
                          .unionByName(_changes(touched, ("viewers", "clickers"), -1)))
        self.changes.add(changes.where(" or ".join(f"{m} != 0" for m in MEASURES)), batch_id)
        self.users.add(people, batch_id)
        self._report(new.agg(F.min("first")).first()[0], last, due, batch_id)
        self.reported.add(self.spark.createDataFrame([(due,)], REPORTED), batch_id)
        people.unpersist()
        new.unpersist()

    def _report(self, changed: int | None, last: int | None, due: int, batch_id: int) -> None:
        """Make the reports from the first that is new or ``changed`` until ``due``."""
        start = min(t for t in (changed, due if last is None else last + STEP) if t is not None)
        changes = self.changes.before(batch_id + 1).where(F.col("at") >= start)
        if last is not None and folder_exists(self.spark, self.path):
            before = self._counts(start - STEP).withColumn("at", F.lit(start).cast("long"))
            changes = changes.unionByName(before)
        runs = _runs(changes, due).sortWithinPartitions("at").persist()
        # a day at a time: writing all days at once would sort every row of every report by its date
        days = runs.select(F.explode(F.sequence(F.floor(F.col("at") / DAY) * DAY, "until", F.lit(DAY).cast("long"))).alias("day"))
        for day, in sorted(days.distinct().collect()):
            (_half_hours(runs, day, day + DAY - STEP).write.mode("overwrite")
             .parquet(f"{self.path}/report_date={_date(day)}/{BATCH}={batch_id}"))
        runs.unpersist()
        made = self.spark.range(start, due + 1, STEP).select(F.col("id").alias("at"), F.lit(batch_id).cast("long").alias(BATCH))
        if last is not None and not self.made.segments_before(batch_id) and folder_exists(self.spark, self.path):
            made = made.unionByName(_newest(self.spark.read.parquet(self.path)))
        self.made.add(made, batch_id)

    def read(self) -> DataFrame:
        """One row for each report and viewed ad, by events and by distinct users."""
        clicks, clickers = (F.when(F.col("click_rows") > 0, F.col(c)) for c in ("click_rows", "clickers"))
        return self._counts().where("view_rows > 0").select(
            F.timestamp_seconds("at").alias("report_time"), "ad_id", F.col("view_rows").alias("count_view"),
            clicks.alias("count_click"), ratio(clicks, F.col("view_rows")).alias("CTR"),
            F.col("viewers").alias("count_unique_uuid_view"), clickers.alias("count_unique_uuid_click"),
            ratio(clickers, F.col("viewers")).alias("CTR_unique_uuid"))


def schedule_reports(spark: SparkSession, messages_path: str, out_dir: str, checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Make both 48-hour reports for every half hour that passes in a folder of landed messages."""
    reports = ScheduledReports(spark, out_dir)
    stream = read_stream(spark, messages_path, schemas.ENVELOPE, max_files_per_trigger)
    return run_once(stream, reports.add, checkpoint, available_now)
