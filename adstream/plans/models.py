"""Model jobs: click probability per ad, fair listing prices, next-day views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstream.operators import models as Mo
from adstream.sources import tables as T


def click_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad: views, views followed by a click within 48 hours, and the
    learned probability that a view is followed by a click."""
    scored, _ = Mo.click_probability(T.ad_views(spark, tables_dir), T.ad_clicks(spark, tables_dir))
    return scored


def listing_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fair price for every current listing, learned from all stored listings."""
    return Mo.listing_price_model(T.ad_listings(spark, tables_dir))


def ad_views_forecast(spark: SparkSession, tables_dir: str, forecast_date=None) -> DataFrame:
    """Each ad's forecast views for the day after the history (or ``forecast_date``)."""
    return Mo.views_forecast(T.ad_views(spark, tables_dir), forecast_date)
