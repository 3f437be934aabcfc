"""CTR jobs against their reference SQL on the sf0.01 tables."""

import pytest

from adstream.plans import ctr
from adstream.plans.sql import load
from tests.conftest import assert_same, data_dir

AS_OF = "2024-03-31 00:00:00"
NOW = "TIMESTAMPTZ '2024-03-31 00:00:00+00'"


def at(sql: str, now: str = NOW) -> str:
    return sql.replace("now()", now)


@pytest.mark.parametrize("name", [
    "ctr_report", "unique_ctr_report", "top_ctr_ads", "top_unique_ctr_ads", "views_per_ad",
    "clicks_per_ad", "viewers_per_ad", "clickers_per_ad", "recent_events", "smoothed_ctr_top",
    "ctr_trend"])
def test_report_matches_sql(spark, duck01, name):
    kwargs = {"as_of": AS_OF}
    if name in ("ctr_report", "unique_ctr_report"):
        kwargs["show"] = 0
    df = getattr(ctr, name)(spark, data_dir("sf0.01"), **kwargs)
    assert df.count() > 0
    assert_same(df, duck01, at(load(name)))


@pytest.mark.parametrize("name", ["daily_ctr_by_ad", "hourly_ctr_profile"])
def test_history_matches_sql(spark, duck01, name):
    assert_same(getattr(ctr, name)(spark, data_dir("sf0.01")), duck01, load(name))


def test_report_order(spark):
    rows = ctr.ctr_report(spark, data_dir("sf0.01"), as_of=AS_OF, show=0).collect()
    keys = [(-r["CTR"], r["ad_id"] is None, r["ad_id"] or 0) for r in rows]
    assert keys == sorted(keys)
