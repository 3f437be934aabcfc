"""Jobs over listing messages and the stored listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstream.operators import listings as L
from adstream.operators import similar
from adstream.plans._io import output_folder
from adstream.sources import tables as T
from adstream.sources.schemas import MESSAGE_ID
from adstream.sources.sinks import append_new
from adstream.sources.versions import read_version, write_version


def unpack_listing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed listing message unpacked into one row per listing, with its coordinates and
    position.
    """
    return L.unpack_listing_messages(T.listing_messages(spark, tables_dir))


def listing_message_rejects(spark: SparkSession, tables_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Rejected listing messages with reason and raw value, in a quarantine table."""
    rejects = L.listing_message_rejects(T.listing_messages(spark, tables_dir), with_value=True)
    path = output_folder(spark, "listing_message_rejects", output_dir) + "/quarantine"
    append_new(rejects, path, MESSAGE_ID)
    return spark.read.parquet(path).select("topic", "partition", "offset", "reason")


def current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored row of every listing code."""
    return L.current_listings(T.ad_listings(spark, tables_dir))


def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's stored prices, one row per change."""
    return L.listing_price_history(T.ad_listings(spark, tables_dir))


def price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-listings at a lower numeric price, with the size of the cut."""
    return L.price_drops(T.ad_listings(spark, tables_dir))


def price_stats_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price count, min, max, mean and median of current listings per make, model and year."""
    return L.price_stats_by_model(T.ad_listings(spark, tables_dir))


def listing_counts_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings per (make, model), per make and overall."""
    return L.listing_counts_rollup(T.ad_listings(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile prices of current listings per make."""
    return L.approx_price_quantiles(T.ad_listings(spark, tables_dir))


def dedupe_stored_listings(spark: SparkSession, tables_dir: str,
                           table_path: str | None = None) -> DataFrame:
    """Remove exact duplicate rows of a stored listing table, in place.

    ``table_path`` is a table kept as versions (``adstream.sources.versions``).
    The deduplicated rows become its next version, which replaces the last one
    at the moment it is complete; a run that breaks off leaves the table as it
    was.  Without ``table_path`` the job works on a copy of
    ``<tables_dir>/ad_listings.parquet`` under its output folder.
    """
    if table_path is None:
        table_path = output_folder(spark, "dedupe_stored_listings", None) + "/ad_listings"
        write_version(T.ad_listings(spark, tables_dir), table_path)
    write_version(L.dedupe_listings(read_version(spark, table_path)), table_path)
    return read_version(spark, table_path)


def listing_time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing code: first and last stored time, days on market, relistings and first and
    last price.
    """
    return L.listing_time_on_market(T.ad_listings(spark, tables_dir))


def similar_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each current listing, the five others of its make and model closest in price."""
    return similar.similar_listings(T.ad_listings(spark, tables_dir))
