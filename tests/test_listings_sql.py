"""Listing-message, stored-listing and search-page jobs against reference SQL (sf0.01)."""

import json
import math

import pytest

from adstream.plans import listings
from adstream.plans.sql import load
from tests.conftest import assert_same, data_dir

LISTING_JOBS = ["unpack_listing_messages", "listing_message_rejects", "current_listings",
                "listing_price_history", "price_drops", "price_stats_by_model",
                "dedupe_stored_listings", "listing_counts_rollup", "similar_listings"]


def _messages(rows):
    return {(r[0], r[1]): (r[2], json.loads(r[3])) for r in rows}


def test_price_quantiles_within_rank_tolerance(spark, duck01):
    got = {r["car_brand"]: r for r in
           listings.approx_price_quantiles(spark, data_dir("sf0.01")).collect()}
    values = {}
    sql = load("exact_price_quantiles").split("SELECT car_brand, count(*)")[0]
    for brand, value in duck01.execute(sql + "SELECT car_brand, value FROM k "
                                       "WHERE car_brand IS NOT NULL AND value IS NOT NULL").fetchall():
        values.setdefault(brand, []).append(value)
    assert set(got) == set(values)
    for brand, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[brand]["listings"] == n
        tol = max(1, 0.01 * n)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[brand][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (brand, col)


def test_time_on_market_matches_sql(spark, duck01):
    df = listings.listing_time_on_market(spark, data_dir("sf0.01"))
    assert df.count() > 0
    assert_same(df, duck01, load("listing_time_on_market"))
