"""Texts that only look like JSON or numbers; all rows are made up for the test."""

import pytest

from adstream.functions import text as X
from adstream.operators import listings as L
from adstream.operators import messages as M
from adstream.session import ensure_utc
from pyspark.sql import functions as F

EVENT = '{"ad_id": 1, "timestamp": "2024-03-01T10:00:00", "uuid": "u"}'


@pytest.mark.parametrize("value, reason", [
    (EVENT, None), (f" {EVENT}\n", None), (f"{EVENT}{EVENT}", "not_json"), (f"{EVENT} junk }}", "not_json"),
    (f"{EVENT},{EVENT}", "not_json"), (f'{EVENT},"end of text"', "not_json"), (f'{EVENT},"end of text",null', "not_json"),
    (f"[{EVENT}]", "not_json"), ("", "not_json"), (None, "no_value"),
    (EVENT.replace('"uuid"', '"ad_id": 2, "uuid"'), None), (EVENT.replace("10:00:00", r"10:00:00\n"), "timestamp")])
def test_event_messages(spark, value, reason):
    ensure_utc(spark)
    row = (None if value is None else value.encode(), "view", 0, 1)
    df = spark.createDataFrame([row], "value binary, topic string, partition int, offset long")
    assert M.with_reject_reason(df, ["offset"]).first()["reason"] == reason


@pytest.mark.parametrize("value, rows", [
    ('[{"code": "a"}, 1, {"code": "b"}]', 2), ('[{"code": "a"}] [{"code": "b"}]', None), ('[{"code": "a"}]]', None),
    ('{"code": "a"}', None), ("[]", 0), ('[{"code": "a", "code": "b"}]', 1)])
def test_listing_messages(spark, value, rows):
    ensure_utc(spark)
    df = spark.createDataFrame([(value.encode(),)], "value binary")
    assert L.unpack(df, []).count() == (rows or 0)
    assert (df.select(L.message_reject_reason(F.col("value"))).first()[0] is None) == (rows is not None)


PAGE = '{"data": {"ads": [{"type": "ad", "detail": {"code": "a"}}]}}'


def test_numbers_end_with_their_text(spark):
    df = spark.createDataFrame([("85000\n km",), ("85000 km",), ("85000\n",)], "t string")
    assert [r[0] for r in df.select(X.mileage_number(F.col("t"))).collect()] == [None, "85000", None]
    assert [r[0] for r in df.select(X.numeric_price(F.col("t"))).collect()] == [None, None, None]
