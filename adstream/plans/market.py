"""Jobs over traffic and the listings that its ads show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstream.operators import market as K
from adstream.sources import tables as T


def traffic_with_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every view and click with the car it showed, with make, model and price as listed at that moment."""
    return K.traffic_with_listings(T.ad_views(spark, tables_dir), T.ad_clicks(spark, tables_dir),
                                   T.listing_ads(spark, tables_dir), T.ad_listings(spark, tables_dir))


def price_change_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users to tell about a price cut: those who viewed the listing in the week before it."""
    return K.price_change_alerts(T.ad_views(spark, tables_dir), T.listing_ads(spark, tables_dir),
                                 T.ad_listings(spark, tables_dir))


def price_cut_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and clicks of a listing in the weeks before and after each price cut."""
    return K.price_cut_effect(T.ad_views(spark, tables_dir), T.ad_clicks(spark, tables_dir),
                              T.listing_ads(spark, tables_dir), T.ad_listings(spark, tables_dir))


def demand_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, views, distinct viewers, clicks and click-through rate of each make and model."""
    return K.demand_by_model(T.ad_views(spark, tables_dir), T.ad_clicks(spark, tables_dir),
                             T.listing_ads(spark, tables_dir), T.ad_listings(spark, tables_dir))
