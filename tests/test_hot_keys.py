"""One user (and one ad-user pair) holding most rows, with sessions and
view-click matches crossing many chunk boundaries; the chunked scans must
equal the reference SQL.  The rows are made up for the test."""

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F
from adstream.operators import events as E
from adstream.operators import listings as L
from adstream.operators import users as U
from adstream.operators.components import connected_components
from adstream.plans.sql import load
from tests.conftest import assert_same


def _hot_events(spark, n, seed):
    # gaps of 0..59 minutes (some exactly 30), one hot user on ad 1, a few others
    i = F.col("id")
    gap_min = (F.abs(F.xxhash64(i, F.lit(seed))) % 60)
    return (spark.range(n)
            .withColumn("g", gap_min)
            .withColumn("t", F.sum("g").over(Window.orderBy("id")))
            .select(F.when(i % 7 == 0, F.lit(2)).otherwise(F.lit(1)).cast("int").alias("ad_id"),
                    (F.lit(1_709_251_200) + F.col("t") * 60 + (i % 5)).cast("timestamp").alias("timestamp"),
                    F.when(i % 11 == 0, F.lit("other")).otherwise(F.lit("hot")).alias("uuid")))


def _duck(views, clicks):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, df in (("ad_views", views), ("ad_clicks", clicks)):
        pdf = df.toPandas()
        pdf["timestamp"] = pdf["timestamp"].dt.tz_localize("UTC")
        con.register(name + "_pdf", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_pdf")
    return con


def test_hot_user_sessions_and_matches(spark):
    views = _hot_events(spark, 3000, 1).cache()
    clicks = _hot_events(spark, 800, 2).cache()
    con = _duck(views, clicks)
    assert_same(U.user_sessions(views, clicks), con, load("user_sessions"))
    assert_same(E.view_to_click_latency(views, clicks), con, load("view_to_click_latency"))
    assert_same(E.click_without_view(views, clicks), con, load("click_without_view"))


def test_hot_code_price_history(spark):
    rows = (spark.range(2000)
            .select(F.lit("hot").alias("code"), F.lit("m").alias("car_name"),
                    F.lit("b").alias("car_brand"), F.lit("1399").alias("year"),
                    (F.lit(1_709_251_200) + F.col("id") * 3000).cast("timestamp").alias("time"),
                    (F.lit(1000) - (F.col("id") % 9) * 10 + (F.col("id") % 4)).cast("string").alias("price"),
                    F.lit("0").alias("mileage")))
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    pdf = rows.toPandas()
    pdf["time"] = pdf["time"].dt.tz_localize("UTC")
    con.register("ad_listings_pdf", pdf)
    con.execute("CREATE VIEW ad_listings AS SELECT * FROM ad_listings_pdf")
    assert_same(L.listing_price_history(rows), con, load("listing_price_history"))
    assert_same(L.price_drops(rows), con, load("price_drops"))


def test_components_of_a_long_chain(spark):
    n = 300
    order = [i * 7 % n for i in range(n)]
    chain = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1000), (2000, 2001), (None, 3)], "src long, dst long")
    found = {r.v: r.component for r in connected_components(chain).collect()}
    assert found == dict.fromkeys(range(n), 0) | {1000: 1000, 2000: 2000, 2001: 2000}
