"""Traffic joined with the cars it showed, through the register of ads (ad_id, code).

One ad can hold a large part of all traffic, so nothing is keyed by the ad or
its listing alone: timelines are cut into hours, and price cuts meet traffic by
listing and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstream.operators.ctr import ratio
from adstream.operators.listings import TIE_BREAK, latest_per_code, price_drops
from adstream.operators.ordered import chunked_latest

DETAILS = ["car_brand", "car_name", "year", "price", "mileage"]
WEEK_DAYS = 7


def _traffic(views: DataFrame, clicks: DataFrame) -> DataFrame:
    columns = ["ad_id", "timestamp", "uuid"]
    return views.select(F.lit("view").alias("kind"), *columns).unionByName(clicks.select(F.lit("click").alias("kind"), *columns))


def _with_code(events: DataFrame, register: DataFrame) -> DataFrame:
    """Events with the code of the listing that their ad shows, NULL if none."""
    return events.join(register.select(F.col("ad_id").cast("int").alias("ad_id"), "code"), "ad_id", "left")


def traffic_with_listings(views: DataFrame, clicks: DataFrame, register: DataFrame, listings: DataFrame) -> DataFrame:
    """Every view and click with its listing as it was stored last before the event."""
    events = _with_code(_traffic(views, clicks), register)
    dated = F.col("code").isNotNull() & F.col("timestamp").isNotNull()
    # of rows stored at one time, the smallest counts, with NULL after every text
    order = F.struct(*[part.alias(f"k{n}") for n, part in enumerate(
        part for c in TIE_BREAK for part in (F.col(c).isNull(), F.col(c)))])
    stored = (listings.where("code is not null and time is not null").groupBy("code", F.col("time").alias("timestamp"))
              .agg(F.min_by(F.struct(F.col("time").alias("listed_at"), *DETAILS), order).alias("listing")))
    timeline = events.where(dated).unionByName(stored, allowMissingColumns=True)
    in_force = (chunked_latest(timeline, ["code"], "timestamp", F.col("listing").isNotNull(), "listing", "found")
                .where(F.col("kind").isNotNull()).drop("listing").withColumnRenamed("found", "listing"))
    columns = ["kind", "ad_id", "timestamp", "uuid", "code"]
    return (in_force.select(*columns, "listing").unionByName(events.where(~dated).select(*columns), allowMissingColumns=True)
            .select(*columns, "listing.listed_at", *[f"listing.{c}" for c in DETAILS]))


def _around_cuts(events: DataFrame, cuts: DataFrame, days_after: int) -> DataFrame:
    """Each event with a code and time, once for every price cut of its listing from ``WEEK_DAYS`` later
    to ``days_after`` days earlier."""
    day = F.to_date("timestamp")
    days = F.sequence(F.date_sub(F.to_date("time"), WEEK_DAYS), F.date_add(F.to_date("time"), days_after))
    near = cuts.withColumn("day", F.explode(days))
    return (events.where("code is not null and timestamp is not null").withColumn("day", day).join(near, ["code", "day"])
            .where((F.col("timestamp") >= F.col("time") - F.expr(f"INTERVAL {WEEK_DAYS} DAYS"))
                   & (F.col("timestamp") < F.col("time") + F.expr(f"INTERVAL {days_after} DAYS"))))


def price_change_alerts(views: DataFrame, register: DataFrame, listings: DataFrame) -> DataFrame:
    """Users who viewed a listing in the week before its price was cut, with their last view."""
    seen = _with_code(views.where("uuid is not null and ad_id is not null"), register)
    return (_around_cuts(seen, price_drops(listings), days_after=0)
            .groupBy("uuid", "code", F.col("time").alias("drop_time"), "old_price", "new_price")
            .agg(F.max("timestamp").alias("last_viewed"))
            .select("uuid", "code", "drop_time", "last_viewed", "old_price", "new_price"))


def price_cut_effect(views: DataFrame, clicks: DataFrame, register: DataFrame, listings: DataFrame) -> DataFrame:
    """Views and clicks of a listing in the week before and the week after each price cut."""
    cuts = price_drops(listings).select("code", "time", "old_price", "new_price")
    events = _with_code(_traffic(views, clicks).where("ad_id is not null"), register)
    near = _around_cuts(events, cuts.select("code", "time"), days_after=WEEK_DAYS)
    # cuts without any traffic count too
    rows = near.select("code", "time", "kind", (F.col("timestamp") < F.col("time")).alias("before")).unionByName(
        cuts, allowMissingColumns=True)

    def counted(kind: str, before: Column) -> Column:
        return F.count_if((F.col("kind") == kind) & before)
    return rows.groupBy("code", "time").agg(
        F.max("old_price").alias("old_price"), F.max("new_price").alias("new_price"),
        counted("view", F.col("before")).alias("views_before"), counted("view", ~F.col("before")).alias("views_after"),
        counted("click", F.col("before")).alias("clicks_before"), counted("click", ~F.col("before")).alias("clicks_after"))


def demand_by_model(views: DataFrame, clicks: DataFrame, register: DataFrame, listings: DataFrame) -> DataFrame:
    """Current listings of each make and model, and the traffic of their ads."""
    model = ["car_brand", "car_name"]
    current = latest_per_code(listings).select("code", *model)
    ads = register.join(current, "code").select(F.col("ad_id").cast("int").alias("ad_id"), *model)
    # one row for each ad and user before anything is joined
    per_user = _traffic(views, clicks).groupBy("ad_id", "kind", "uuid").agg(F.count(F.lit(1)).alias("events"))
    traffic = per_user.join(ads, "ad_id").groupBy(*model, "kind", "uuid").agg(F.sum("events").alias("events"))
    rows = traffic.unionByName(current.select(*model, F.lit("listing").alias("kind"), F.lit(1).cast("long").alias("events")),
                               allowMissingColumns=True)

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("events")).otherwise(0))
    viewers = F.count(F.when(F.col("kind") == "view", F.col("uuid")))
    return rows.groupBy(*model).agg(
        total("listing").alias("listings"), total("view").alias("views"), viewers.alias("viewers"),
        total("click").alias("clicks")).withColumn("CTR", ratio(F.col("clicks"), F.col("views")))
