"""Listing messages and the stored listing table.

A listing message's value is a JSON array of listing objects.  Unpacking
keeps every object element with its position; fields are the JSON strings as
sent, with numbers and booleans as their JSON text.  The current state of a
listing is its latest stored row, chosen with one ``min`` over an ordering
struct per code, so the choice is a hash aggregation with map-side partial
results rather than a sort of every code's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstream.functions import json_values as J
from adstream.functions.text import ascii_digits, numeric_price, strip
from adstream.functions.times import listing_time
from adstream.operators.ordered import chunked_lag
from adstream.sources.schemas import MESSAGE_ID, STORED_LISTING
from adstream.sources.tables import distinct_messages

STORED_COLUMNS = [f.name for f in STORED_LISTING.fields]
TIE_BREAK = ["price", "mileage", "year", "car_name", "car_brand"]


def listing_fields(element: Column) -> list[Column]:
    """The seven stored columns of one listing object (time parsed)."""
    out = []
    for name in STORED_COLUMNS:
        text = J.text_field(element, name)
        out.append((listing_time(text) if name == "time" else text).alias(name))
    return out


def unpack(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per object element of each message's JSON array, with ``pos``."""
    keep = keep if keep is not None else MESSAGE_ID
    text = F.col("_text")
    arrays = (messages.select(*keep, F.col("value").cast("string").alias("_text"))
              .select(*keep, F.when(J.text_is_array(text),
                                    F.try_variant_get(J.parse(text), "$", "array<variant>"))
                      .alias("_items")))
    items = arrays.select(*keep, F.posexplode("_items").alias("pos", "_e"))
    return (items.where(J.is_object(F.col("_e")))
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    *listing_fields(F.col("_e"))))


def unpack_listing_messages(messages: DataFrame) -> DataFrame:
    return unpack(distinct_messages(messages), MESSAGE_ID)


def message_reject_reason(value: Column) -> Column:
    """"no_value", "not_json_array" or NULL for a valid JSON array."""
    text = value.cast("string")
    valid = J.parse(text).isNotNull() & J.text_is_array(text)
    return (F.when(value.isNull(), F.lit("no_value"))
            .when(~valid, F.lit("not_json_array")))


def listing_message_rejects(messages: DataFrame, with_value: bool = False) -> DataFrame:
    cols = [*MESSAGE_ID, message_reject_reason(F.col("value")).alias("reason")]
    if with_value:
        cols.append("value")
    return distinct_messages(messages).select(*cols).where(F.col("reason").isNotNull())


def _order_key() -> Column:
    """Sorts the preferred row first: latest time (NULL last), then the
    smallest (price, mileage, year, car_name, car_brand), NULL after text."""
    parts = [F.col("time").isNull(), -F.unix_micros("time")]
    for c in TIE_BREAK:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def latest_per_code(listings: DataFrame) -> DataFrame:
    """One row per non-NULL code: its latest listing (ties broken by text)."""
    keyed = listings.where(F.col("code").isNotNull()).select(
        "code", F.struct(_order_key().alias("k"),
                         F.struct(*STORED_COLUMNS).alias("row")).alias("c"))
    best = keyed.groupBy("code").agg(F.min("c").alias("c"))
    return best.select(*[F.col(f"c.row.{c}").alias(c) for c in STORED_COLUMNS])


def current_listings(listings: DataFrame) -> DataFrame:
    return latest_per_code(listings)


def listing_price_history(listings: DataFrame) -> DataFrame:
    """First price of each code and every later change, with the previous price."""
    d = (listings.where(F.col("code").isNotNull() & F.col("time").isNotNull()
                        & F.col("price").isNotNull())
         .select("code", "time", "price").distinct())
    with_prev = chunked_lag(d, ["code"], "time", ["time", "price"], "price", "previous_price")
    return with_prev.select("code", "time", "price", "previous_price").where(F.col("previous_price").isNull()
                           | (F.col("previous_price") != F.col("price")))


def price_drops(listings: DataFrame) -> DataFrame:
    """Re-listings at a lower numeric price than the code's previous row."""
    d = (listings.where(F.col("code").isNotNull() & F.col("time").isNotNull())
         .select("code", "time", numeric_price(F.col("price")).alias("value"))
         .where(F.col("value").isNotNull()).distinct())
    with_prev = chunked_lag(d, ["code"], "time", ["time", "value"], "value", "old_price")
    drops = with_prev.where(F.col("value") < F.col("old_price"))
    return drops.select("code", "time", "old_price", F.col("value").alias("new_price"),
                        ((F.col("old_price") - F.col("value")) / F.col("old_price") * F.lit(100.0))
                        .alias("drop_pct"))


def price_stats_by_model(listings: DataFrame) -> DataFrame:
    cur = latest_per_code(listings)
    kept = (cur.select("car_brand", "car_name",
                       ascii_digits(strip(F.col("year"))).alias("year"),
                       numeric_price(F.col("price")).alias("value"))
            .where(F.col("car_brand").isNotNull() & F.col("car_name").isNotNull()
                   & F.col("year").isNotNull() & F.col("value").isNotNull()))
    return kept.groupBy("car_brand", "car_name", "year").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
        F.avg("value").alias("avg_price"),
        F.percentile("value", 0.5).alias("median_price"))


def dedupe_listings(listings: DataFrame) -> DataFrame:
    return listings.select(*STORED_COLUMNS).distinct()


def listing_counts_rollup(listings: DataFrame) -> DataFrame:
    """Current listings per (make, model), per make and overall, in one pass."""
    cur = latest_per_code(listings)
    rolled = cur.rollup("car_brand", "car_name").agg(
        F.count(F.lit(1)).alias("listings"), F.grouping_id().alias("g"))
    level = (F.when(F.col("g") == 0, F.lit("model"))
             .when(F.col("g") == 1, F.lit("brand")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "car_brand", "car_name", "listings")


def approx_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p10, p50, p90 of numeric current prices per make, from a quantile sketch."""
    cur = latest_per_code(listings)
    kept = (cur.select("car_brand", numeric_price(F.col("price")).alias("value"))
            .where(F.col("car_brand").isNotNull() & F.col("value").isNotNull()))
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    per = kept.groupBy("car_brand").agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
    return per.select("car_brand", "listings", F.col("q")[0].alias("p10"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def listing_time_on_market(listings: DataFrame) -> DataFrame:
    """Per code: first and last stored time, days between, stored rows,
    relistings (distinct stored times after the first) and the prices of the
    first and last stored rows (several rows at one time: the smallest price,
    NULL last).

    One partial aggregation per code: the first and last rows are each a
    ``min`` over an ordering struct (time ascending, or descending through
    its negated microseconds).
    """
    kept = listings.where(F.col("code").isNotNull() & F.col("time").isNotNull())
    no_price = F.col("price").isNull()
    per = kept.groupBy("code").agg(
        F.min(F.struct(F.col("time").alias("t"), no_price.alias("n"), F.col("price").alias("p")))
        .alias("f"),
        F.min(F.struct((-F.unix_micros("time")).alias("t"), no_price.alias("n"),
                       F.col("price").alias("p"), F.col("time").alias("time"))).alias("l"),
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("time").alias("times"))
    days = (F.unix_micros("l.time") - F.unix_micros("f.t")) / F.lit(86_400_000_000.0)
    return per.select("code", F.col("f.t").alias("first_time"), F.col("l.time").alias("last_time"),
                      days.alias("days_on_market"), "stored_rows",
                      (F.col("times") - 1).alias("relistings"),
                      F.col("f.p").alias("first_price"), F.col("l.p").alias("last_price"))
