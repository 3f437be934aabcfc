"""Reports on traffic and the cars it showed, against reference SQL and on made-up edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adstream.operators import market as K
from adstream.plans import market
from adstream.plans.sql import load
from adstream.sources import schemas
from tests.conftest import assert_same, data_dir

JOBS = ["traffic_with_listings", "price_change_alerts", "price_cut_effect", "demand_by_model"]
CUT = dt.datetime(2024, 3, 10, 12)


@pytest.mark.parametrize("name", JOBS)
def test_market_jobs_match_sql(spark, duck01, name):
    df = getattr(market, name)(spark, data_dir("sf0.01"))
    assert df.count() > 0
    assert_same(df, duck01, load(name))


def test_limits_of_the_weeks_around_a_cut(spark):
    """Made-up views exactly at, and a microsecond off, the limits of both weeks."""
    tick, week = dt.timedelta(microseconds=1), dt.timedelta(days=7)
    times = [CUT - week - tick, CUT - week, CUT - tick, CUT, CUT + week - tick, CUT + week]
    views = spark.createDataFrame([(1, t, f"u{n}") for n, t in enumerate(times)] + [(2, CUT - tick, "u2")], schemas.AD_EVENT)
    register = spark.createDataFrame([(1, "c"), (2, "c"), (3, None)], "ad_id long, code string")
    listings = spark.createDataFrame([("c", "n", "b", "y", CUT - week * 2, "200", "0"), ("c", "n", "b", "y", CUT, "100", "0")],
                                     schemas.STORED_LISTING)
    row, = K.price_cut_effect(views, views.limit(0), register, listings).collect()
    assert (row.views_before, row.views_after, row.clicks_before, row.clicks_after) == (3, 2, 0, 0)
    alerts = K.price_change_alerts(views, register, listings).orderBy("uuid").collect()
    assert [(r.uuid, r.old_price, r.new_price) for r in alerts] == [("u1", 200, 100), ("u2", 200, 100)]
    shown = K.traffic_with_listings(views, views.limit(0), register, listings)
    assert shown.where(F.col("price") == "100").count() == 3 and shown.count() == 7
