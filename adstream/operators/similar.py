"""Similar cars: the listings of the same make and model that are closest in price.

Neighbours come from the sorted list of each model's distinct prices, never
from pairs of listings.  A price keeps only the few smallest codes listed at
it, since no other can be among the closest.  The list is cut into blocks that
are lent the prices next to them, so one very common model is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstream.functions.text import numeric_price
from adstream.operators.listings import latest_per_code
from adstream.operators.numbering import number_rows

MODEL = ["car_brand", "car_name"]
# Distinct prices of one model that are worked through together.
BLOCK = 10_000


def closest_codes(prices: DataFrame, n: int, block: int = BLOCK) -> DataFrame:
    """For each (model, price) the ``n`` codes closest in price, ties by code, as ``closest`` (code, price).

    ``prices`` has one row for each model and price with its smallest ``codes``.
    """
    at = F.col("position")
    near = F.array_distinct(F.transform(F.array(at - n, at, at + n), lambda p: F.floor(p / block)))
    lent = (number_rows(prices, MODEL, ["price"]).withColumn("block", F.explode(near))
            .withColumn("lent", F.col("block") != F.floor(at / block)))
    around = Window.partitionBy(*MODEL, "block").orderBy("price").rowsBetween(-n, n)
    others = F.flatten(F.transform("around", lambda p: F.transform(p["codes"], lambda code: F.struct(
        F.abs(p["price"] - F.col("price")).alias("distance"), code.alias("code"), p["price"].alias("price")))))
    return (lent.withColumn("around", F.collect_list(F.struct("price", "codes")).over(around)).where("not lent")
            .select(*MODEL, "price", F.slice(F.array_sort(others), 1, n).alias("closest")))


def similar_listings(listings: DataFrame, n: int = 5, block: int = BLOCK) -> DataFrame:
    """For each current listing with a price, the ``n`` others of its model closest in price, ranked."""
    current = (latest_per_code(listings).where("car_brand is not null and car_name is not null")
               .select("code", *MODEL, numeric_price(F.col("price")).alias("price")).where("price is not null"))
    # one more than asked for, since a listing is also found close to itself
    by_code = F.row_number().over(Window.partitionBy(*MODEL, "price").orderBy("code"))
    prices = (current.withColumn("nth", by_code).where(F.col("nth") <= n + 1)
              .groupBy(*MODEL, "price").agg(F.collect_list("code").alias("codes")))
    others = F.slice(F.filter("closest", lambda o: o["code"] != F.col("code")), 1, n)
    found = (current.join(closest_codes(prices, n + 1, block), [*MODEL, "price"])
             .select("code", "price", F.posexplode(others).alias("at", "other")))
    return found.select("code", (F.col("at") + 1).cast("int").alias("rank"), F.col("other.code").alias("similar_code"),
                        (F.col("other.price") - F.col("price")).alias("price_difference"))
