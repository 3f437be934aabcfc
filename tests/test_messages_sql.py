"""Message decoding and ingestion jobs against their reference SQL (sf0.01)."""

import pytest

from adstream.plans import messages
from adstream.plans.sql import load
from tests.conftest import assert_same, data_dir

NOW = "TIMESTAMPTZ '2024-03-31 00:00:00+00'"


def test_live_ctr_matches_sql(spark, duck01):
    df = messages.live_ctr_from_messages(spark, data_dir("sf0.01"), as_of="2024-03-31 00:00:00")
    assert df.count() > 0
    assert_same(df, duck01, load("live_ctr_from_messages").replace("now()", NOW))
