"""Restated figures, recommendations and dated reports against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

from adstream.operators import messages as M
from adstream.plans import ctr, events, messages
from adstream.sources import tables as T
from pyspark.sql import functions as F
from tests.conftest import data_dir, spark_rows


def test_report_for_a_given_time(spark):
    d = data_dir("sf0.01")
    assert spark_rows(ctr.ctr_report_at(spark, d)) == spark_rows(ctr.ctr_report(spark, d, as_of="2024-03-31", show=0))
    assert ctr.ctr_report_at(spark, d).count() > 0


def test_restated_figures(spark):
    d = data_dir("sf0.01")
    landed = T.event_messages(spark, d).distinct().withColumn("arrived", F.col("timestamp"))
    rows = M.decode_events(landed, ["topic", "arrived"]).where("ad_id is not null and timestamp is not null").collect()
    counts = defaultdict(Counter)
    for r in rows:
        midnight = dt.datetime.combine(r.timestamp.date(), dt.time())
        for t in (midnight + dt.timedelta(days=n) for n in (1, 2)):
            assert t - dt.timedelta(hours=48) <= r.timestamp < t
            counts[t, r.ad_id][r.topic, "final"] += 1
            counts[t, r.ad_id][r.topic, "reported"] += r.arrived < t
    expected = {}
    for key, c in counts.items():
        figures = [(c["view", k], c["click", k]) for k in ("reported", "final")]
        if figures[0] != figures[1]:
            expected[key] = [x for v, k in figures for x in (v, k, k / v if v else None)]
    found = {(r.report_time, r.ad_id): list(r)[2:] for r in messages.ctr_restatements(spark, d).collect()}
    assert found == expected and found


def test_recommended_ads(spark):
    d = data_dir("sf0.001")
    viewed = defaultdict(set)
    for r in T.ad_views(spark, d).where("ad_id is not null and timestamp is not null and uuid is not null").collect():
        viewed[r.uuid].add(r.ad_id)
    related = defaultdict(dict)
    for r in events.related_ads_top10(spark, d).collect():
        related[r.ad_id][r.related_ad_id] = r.users
    expected = []
    for user, ads in viewed.items():
        scores = Counter()
        for ad in ads:
            scores.update(related[ad])
        best = sorted((-score, ad) for ad, score in scores.items() if ad not in ads)[:10]
        expected += [(user, n, ad, -score) for n, (score, ad) in enumerate(best, 1)]
    assert sorted(map(tuple, events.recommended_ads(spark, d).collect())) == sorted(expected)
