"""Half-hourly reports made while messages arrive, against counting every report anew; and replayed corrections."""

import datetime as dt
import json
import pathlib
import random
import shutil
import tempfile

from pyspark.sql import functions as F

from adstream.plans import messages, streams
from adstream.plans.sql import load
from adstream.sources import schemas
from adstream.streaming.reports import MEASURES, ScheduledReports, schedule_reports
from tests.conftest import assert_same, data_dir

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
HALF_HOUR = dt.timedelta(minutes=30)


def _made_up_events(chance, count=300):
    """(topic, offset, arrived, happened, ad, user): some late, some from the future, some without a time, ad or user."""
    for n in range(count):
        arrived = START + dt.timedelta(minutes=15 * chance.randrange(16 * 24))
        delay = dt.timedelta(hours=chance.choice([0, 0, 0, 1, 30, 60, -3, -60]))
        yield (chance.choice(["view", "view", "click"]), n, arrived, None if n % 29 == 0 else arrived - delay,
               None if n % 17 == 0 else chance.randrange(4), None if n % 13 == 0 else f"u{chance.randrange(6)}")


def _expected(events):
    times, t = [], min(e[2] for e in events).replace(minute=0)
    while t <= max(e[2] for e in events) + HALF_HOUR:
        times.append(t)
        t += HALF_HOUR
    for t in times:
        counted = [e for e in events if e[2] < t and e[3] is not None and e[3] >= t - dt.timedelta(hours=48)]
        for ad in {e[4] for e in counted if e[0] == "view"}:
            views = [e[5] for e in counted if e[0] == "view" and e[4] == ad]
            clicks = [e[5] for e in counted if e[0] == "click" and e[4] == ad and ad is not None]
            users, clickers = len({*views} - {None}), len({*clicks} - {None})
            yield (t.replace(tzinfo=None), ad, len(views), len(clicks) or None, len(clicks) / len(views), users,
                   clickers if clicks else None, clickers / users if users else 0.0)


def _land(spark, work, part, out="/out"):
    rows = [(None, json.dumps({"ad_id": ad, "timestamp": at and at.strftime("%Y-%m-%dT%H:%M:%SZ"), "uuid": user}).encode(),
             topic, 0, offset, arrived, 0) for topic, offset, arrived, at, ad, user in part]
    spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.mode("append").parquet(work + "/messages")
    schedule_reports(spark, work + "/messages", work + out, work + "/checkpoint")


def _assert_reports(spark, folder, events):
    found = [(r[0].replace(tzinfo=None), *r[1:]) for r in ScheduledReports(spark, folder).read().collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, _expected(events)))


def test_reports_in_any_landing_order(spark):
    chance = random.Random(7)
    events = list(_made_up_events(chance))
    work = tempfile.mkdtemp(prefix="reports-", dir="/tmp")
    ordered = sorted(events, key=lambda e: e[2])
    late = ordered[40:60]  # these land after later ones were reported
    for part in (ordered[:40], ordered[60:200], late + ordered[:5], ordered[200:]):
        _land(spark, work, part)
    _assert_reports(spark, work + "/out", events)


def test_stored_reports_are_read_once(spark):
    """Which batch made a report last is known without looking through the reports."""
    work = tempfile.mkdtemp(prefix="once-", dir="/tmp")
    _land(spark, work, list(_made_up_events(random.Random(3), 40)))
    reports = ScheduledReports(spark, work + "/out").read()
    plan = reports._jdf.queryExecution().executedPlan().toString()
    assert plan.count(work + "/out/reports") == 1


def test_reports_stored_without_the_batches_that_made_them(spark):
    """A folder of reports that has no table of them yet is read, and continued, as it is."""
    work = tempfile.mkdtemp(prefix="older-", dir="/tmp")
    ordered = sorted(_made_up_events(random.Random(5), 120), key=lambda e: e[2])
    _land(spark, work, ordered[:50])
    _land(spark, work, ordered[60:90])
    shutil.copytree(work + "/out", work + "/older", ignore=shutil.ignore_patterns("made"))
    _assert_reports(spark, work + "/older", ordered[:50] + ordered[60:90])
    for part in (ordered[50:60], ordered[90:]):
        _land(spark, work, part, "/older")
    _assert_reports(spark, work + "/older", ordered)


def test_reports_match_sql(spark, duck01):
    assert_same(streams.scheduled_ctr_reports(spark, data_dir("sf0.01")), duck01, load("scheduled_ctr_reports"))


def test_stored_reports_are_written_without_sorting_them(spark, monkeypatch):
    """Each write holds one day, so its rows need no sort by date."""
    written, kind = [], type(spark.range(1))
    write = kind.write.fget
    monkeypatch.setattr(kind, "write", property(lambda df: written.append(df.columns) or write(df)))
    work = tempfile.mkdtemp(prefix="days-", dir="/tmp")
    schedule_reports(spark, data_dir("sf0.001") + "/event_messages.parquet", work, work + "/checkpoint")
    days = {p.name for p in pathlib.Path(work, "reports").iterdir() if p.is_dir()}
    assert written.count(["ad_id", *MEASURES, "at"]) == len(days) > 1


def test_repaired_events_count_in_the_reports(spark):
    """A made-up view and click whose ad_id came as text."""
    folder = tempfile.mkdtemp(prefix="repaired-", dir="/tmp")
    value = b'{"ad_id": "042", "timestamp": "2024-03-30T10:00:00", "uuid": "u"}'
    rows = [(None, value, topic, 0, 1, START, 0) for topic in ("view", "click")] + [
        (None, value.replace(b"042", bad), "view", 0, 2 + n, START, 0) for n, bad in enumerate([b"4 2", b"", b"99999999999", "۴".encode()])]
    spark.createDataFrame(rows, schemas.ENVELOPE).write.parquet(folder + "/event_messages.parquet")
    found = messages.replay_repaired_events(spark, folder, "2024-03-31 00:00:00", output_dir=folder + "/out")
    assert sorted((r.topic, r.ad_id) for r in found.where("repaired").collect()) == [("click", 42), ("view", 42)]
    report = spark.read.option("recursiveFileLookup", "true").parquet(folder + "/out/ctr_report").where(F.col("ad_id") == 42)
    assert [(r.count_view, r.count_click) for r in report.collect()] == [(1, 1)]
