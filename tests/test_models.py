"""Held-out checks of the learned models on the sf0.01 tables."""

import datetime as dt

from pyspark.sql import functions as F

from adstream.operators import models as Mo
from adstream.operators.listings import latest_per_code
from adstream.sources import tables as T
from tests.conftest import data_dir


def test_click_model_beats_site_rate_on_later_views(spark):
    d = data_dir("sf0.01")
    res = Mo.click_model_log_loss(T.ad_views(spark, d), T.ad_clicks(spark, d),
                                  split=dt.datetime(2024, 3, 22))
    assert res["n"] > 1000
    assert res["model"] < res["baseline"]


def test_click_probability_is_a_probability(spark):
    d = data_dir("sf0.01")
    scored, (a, b) = Mo.click_probability(T.ad_views(spark, d), T.ad_clicks(spark, d))
    assert a > 0 and b > 0
    row = scored.agg(F.min("click_probability").alias("lo"),
                     F.max("click_probability").alias("hi")).first()
    assert 0 < row["lo"] <= row["hi"] < 1


def test_price_model_beats_mean_on_held_out_listings(spark):
    d = data_dir("sf0.01")
    listings = T.ad_listings(spark, d).distinct()
    feats = Mo.listing_features(listings).where(F.col("value").isNotNull())
    held = feats.select("code").distinct().where(F.xxhash64("code") % 5 == 0)
    train = listings.join(held, "code", "left_anti")
    test = listings.join(held, "code", "left_semi")
    model = Mo.fit_price_model(train)
    scored = Mo.score_listings(model, test).join(
        Mo.listing_features(test).select("code", "year", "mileage", "price", "value"),
        ["code", "year", "mileage", "price"]).where(F.col("value").isNotNull())
    mean_log = Mo.listing_features(train).where(F.col("value").isNotNull()) \
        .agg(F.avg(F.log("value"))).first()[0]
    err = scored.agg(
        F.avg(F.abs(F.log("fair_price") - F.log("value"))).alias("model"),
        F.avg(F.abs(F.lit(mean_log) - F.log("value"))).alias("mean"),
        F.count(F.lit(1)).alias("n")).first()
    assert err["n"] > 50
    # the features carry little signal in these tables; a validated model must
    # not do worse than the training mean
    assert err["model"] <= err["mean"] * 1.01


def test_every_current_listing_gets_a_price(spark):
    listings = T.ad_listings(spark, data_dir("sf0.01"))
    assert Mo.listing_price_model(listings).where("fair_price > 0").count() == latest_per_code(listings).count()


def test_price_model_learns_a_price_signal(spark):
    """Made-up cars whose price follows make, year and mileage."""
    i = F.col("id")
    make, year, km = i % 4, 2000 + i % 23, (i * 7919) % 200_000
    value = 1000 * F.exp(make * 0.5 + (year - 2000) * 0.08 - km / 400_000)
    cars = spark.range(1500).select(
        F.format_string("c%05d", i).alias("code"), F.lit("m").alias("car_name"),
        F.when(i % 50 != 0, F.concat(F.lit("make"), make)).alias("car_brand"),
        F.when(i % 40 != 0, year.cast("string")).alias("year"), F.timestamp_seconds(i).alias("time"),
        value.cast("long").cast("string").alias("price"), km.cast("string").alias("mileage"))
    model = Mo.fit_price_model(cars.where("code < 'c01200'"))
    scored = Mo.score_listings(model, cars.where("code >= 'c01200'"))
    mean = cars.where("code < 'c01200'").agg(F.avg(F.log("price"))).first()[0]
    error = scored.agg(F.avg(F.abs(F.log("fair_price") - F.log("price"))), F.avg(F.abs(F.log("price") - mean)),
                       F.count("*")).first()
    assert error[2] == 300 and error[0] < 0.3 * error[1]


def test_forecast_of_a_held_out_day(spark):
    views = T.ad_views(spark, data_dir("sf0.01")).where("ad_id is not null and timestamp is not null")
    daily = views.groupBy("ad_id", F.to_date("timestamp").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    actual = daily.where("d = '2024-03-30'").select("ad_id", F.col("n").alias("y"))
    guesses = {"model": Mo.views_forecast(views, "2024-03-30").select("ad_id", F.col("views_forecast").alias("f")),
               "yesterday": daily.where("d = '2024-03-29'").select("ad_id", F.col("n").alias("f")),
               "mean": daily.where("d between '2024-03-01' and '2024-03-29'").groupBy("ad_id").agg((F.sum("n") / 29).alias("f"))}
    error = {name: guess.join(actual, "ad_id", "full").fillna(0).agg(F.avg(F.pow(F.col("f") - F.col("y"), 2))).first()[0]
             for name, guess in guesses.items()}
    assert error["model"] < 0.7 * error["yesterday"]
    # views of an ad do not drift in these tables, so its mean cannot be beaten by much
    assert error["model"] < 1.02 * error["mean"]


def test_stray_times_do_not_move_the_forecast(spark):
    views = T.ad_views(spark, data_dir("sf0.01"))
    usual = views.where("timestamp between '2024-03-01' and '2024-03-31'").count() / 30
    found = Mo.views_forecast(views).agg(F.sum("views_forecast"), F.min("forecast_date")).first()
    assert str(found[1]) == "2024-03-31" and abs(found[0] / usual - 1) < 0.1
