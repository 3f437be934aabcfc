"""Small hand-made inputs with odd rows; expected values worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from adstream.operators import ctr as C
from adstream.operators import listings as L
from adstream.operators import messages as M
from adstream.sources import schemas
from adstream.streaming import listings as SL

T = dt.datetime


def _messages(spark, payloads, topic="view"):
    rows = [(None if p is None else p.encode("utf-8"), topic, 0, i, T(2024, 1, 3, 10, 0), 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        [(None, v, t, p, o, ts, tt) for v, t, p, o, ts, tt in rows], schemas.ENVELOPE)


DECODE_CASES = [
    ('{"ad_id":101,"timestamp":"2024-01-03T10:00:00.123456","uuid":"u1"}',
     (101, T(2024, 1, 3, 10, 0, 0, 123456), "u1"), None),
    ('{"ad_id":101,"timestamp":"2024-01-03T10:00:00","uuid":"u1","extra":1}',
     (101, T(2024, 1, 3, 10), "u1"), None),
    ('{"ad_id":101,"timestamp":"2024-01-03T13:30:00+03:30"}', (101, T(2024, 1, 3, 10), None), "uuid"),
    ('{"ad_id":"101","timestamp":"2024-01-03T10:00:00","uuid":"u1"}',
     (None, T(2024, 1, 3, 10), "u1"), "ad_id"),
    ('{"ad_id":3000000000,"timestamp":"2024-01-03T10:00:00","uuid":"u1"}',
     (None, T(2024, 1, 3, 10), "u1"), "ad_id"),
    ('{"ad_id":101,"timestamp":"soon","uuid":"u1"}', (101, None, "u1"), "timestamp"),
    ('{"ad_id":101,"timestamp":"","uuid":"u1"}', (101, None, "u1"), "timestamp"),
    ('{"ad_id":101,"timestamp":"2024-02-30T10:00:00","uuid":"u1"}', (101, None, "u1"), "timestamp"),
    ('{"uuid":"U1","timestamp":1704276000,"ad_id":7}', (7, T(2024, 1, 3, 10), "U1"), None),
    ('{"ad_id":7,"timestamp":"2024-01-03T10:00:00","uuid":5}', (7, T(2024, 1, 3, 10), None), "uuid"),
    ('{"ad_id":7,"timestamp":"2024-01-03T10:00:00","uuid":null}', (7, T(2024, 1, 3, 10), None), "uuid"),
    ('{"ad_id": 101, "timestamp": "2024-01-03T10:0', (None, None, None), "not_json"),
    ("not json", (None, None, None), "not_json"),
    ("[1, 2]", (None, None, None), "not_json"),
    ("", (None, None, None), "not_json"),
    ("{'ad_id': 1}", (None, None, None), "not_json"),
    (None, (None, None, None), "no_value"),
]


def test_decode_events_every_message_gives_one_row(spark):
    df = _messages(spark, [c[0] for c in DECODE_CASES])
    got = {r["offset"]: (r["ad_id"], r["timestamp"], r["uuid"])
           for r in M.decode_ad_events(df).collect()}
    assert got == {i: c[1] for i, c in enumerate(DECODE_CASES)}


def test_reject_reasons(spark):
    df = _messages(spark, [c[0] for c in DECODE_CASES])
    got = {r["offset"]: r["reason"] for r in M.malformed_event_messages(df).collect()}
    assert got == {i: c[2] for i, c in enumerate(DECODE_CASES) if c[2] is not None}


def test_redeliveries_count_once(spark):
    df = _messages(spark, ['{"ad_id":1,"timestamp":"2024-01-03T10:00:00","uuid":"a"}'] * 2)
    # the same message delivered twice, and a second message with equal content
    again = df.where(F.col("offset") == 0)
    assert M.decode_ad_events(df.unionByName(again)).count() == 2


# ---------------------------------------------------------------- CTR edge cases

FX2 = [
    ("view", 1, "2024-01-02 00:00:00", "a"), ("view", 1, "2024-01-02 00:00:00", "a"),
    ("view", 1, "2024-01-02 01:00:00", "b"), ("view", 1, "2024-01-02 02:00:00", "b"),
    ("click", 1, "2024-01-02 00:00:05", "a"), ("view", 2, "2024-01-01 12:00:00", "a"),
    ("click", 2, "2024-01-01 11:59:59", "a"), ("click", 3, "2024-01-02 00:00:00", "a"),
    ("view", 4, "2024-01-02 00:00:00", "a"), ("click", 4, "2024-01-02 00:00:01", "b"),
    ("click", 4, "2024-01-09 00:00:00", "c"), ("view", 5, "2024-01-02 00:00:00", None),
    ("click", 5, "2024-01-02 00:00:01", "a"), ("view", None, "2024-01-02 00:00:00", "a"),
    ("click", None, "2024-01-02 00:00:01", "a"), ("view", 6, None, "a"),
]


def _events(spark, kind):
    rows = [(a, None if t is None else T.fromisoformat(t), u) for k, a, t, u in FX2 if k == kind]
    return spark.createDataFrame(rows, schemas.AD_EVENT)


AS_OF = T(2024, 1, 3, 12, 0, 0, 900000)


def test_ctr_report_edge_cases(spark):
    rows = C.ctr_report(_events(spark, "view"), _events(spark, "click"), AS_OF).collect()
    assert [tuple(r) for r in rows] == [(4, 1, 2, 2.0), (5, 1, 1, 1.0), (1, 4, 1, 0.25),
                                        (2, 1, None, 0.0), (None, 1, None, 0.0)]


def test_unique_ctr_report_edge_cases(spark):
    rows = C.unique_ctr_report(_events(spark, "view"), _events(spark, "click"), AS_OF).collect()
    assert [tuple(r) for r in rows] == [(4, 1, 2, 2.0), (1, 2, 1, 0.5), (2, 1, None, 0.0),
                                        (5, 0, 1, 0.0), (None, 1, None, 0.0)]


def test_top_n_ranks(spark):
    report = C.ctr_report(_events(spark, "view"), _events(spark, "click"), AS_OF)
    rows = C.top_n(report, "CTR", 3).collect()
    assert [(r["rank"], r["ad_id"]) for r in rows] == [(1, 4), (2, 5), (3, 1)]


def test_closed_form_traffic(spark):
    # every event viewed twice, clicked once when ad_id is divisible by 3 or 5
    base = (spark.range(5000)
            .select((F.lit(100) + F.col("id") % 51).cast("int").alias("ad_id"),
                    (F.lit(T(2024, 1, 3).timestamp()) + F.col("id") % 1800)
                    .cast("timestamp").alias("timestamp"),
                    F.concat(F.lit("u"), (F.col("id") % 97).cast("string")).alias("uuid")))
    views = base.unionByName(base)
    clicks = base.where((F.col("ad_id") % 3 == 0) | (F.col("ad_id") % 5 == 0))
    as_of = T(2024, 1, 4)
    got = {r["ad_id"]: r["CTR"] for r in C.ctr_report(views, clicks, as_of).collect()}
    uniq = {r["ad_id"]: r["CTR_unique_uuid"] for r in C.unique_ctr_report(views, clicks, as_of).collect()}
    assert len(got) == 51
    for ad in range(100, 151):
        hot = ad % 3 == 0 or ad % 5 == 0
        assert got[ad] == (0.5 if hot else 0.0)
        assert uniq[ad] == (1.0 if hot else 0.0)


# ---------------------------------------------------------------- normalisation

FX3 = [
    (["پژو، 206", "1399", "450,000,000", "85,000 km"], ["پژو", "206", "1399", "450000000", "85000"]),
    (["Kia، Rio، LX", " 2018 ", "0", "صفر کیلومتر"], ["Kia", "Rio", "2018", "0", "0"]),
    (["\tKia ،  Rio ", "2018\n", "1,200", "کارکرده"], ["Kia", "Rio", "2018", "1200", "0"]),
    (["Kia، Rio", "2018", "توافقی", "5,000 کارکرده"], ["Kia", "Rio", "2018", "توافقی", "0"]),
    (["Kia، Rio", "۱۳۹۹", "۱,۲۰۰", "۱۲,۰۰۰ km"], ["Kia", "Rio", "۱۳۹۹", "۱۲۰۰", "12000"]),
    (["Kia، ", "2018", "007", "007 km"], ["Kia", "", "2018", "007", "7"]),
    (["Kia، Rio", "\x1c2018　", "1", "٣ km"], ["Kia", "Rio", "2018", "1", "3"]),
    (["Kia, Rio", "2018", "1", "1 km"], "title"),
    (["Kia،Rio", "2018", "1", "1 km"], "title"),
    (["Kia، Rio", None, "1", "1 km"], "year"),
    (["Kia، Rio", "2018", None, "1 km"], "price"),
    (["Kia، Rio", "2018", "1", " 1 km"], "mileage"),
    (["Kia، Rio", "2018", "1", "12.5 km"], "mileage"),
    (["Kia، Rio", "2018", "1", "85,000km"], "mileage"),
    (["Kia، Rio", "2018", "1", "99999999999999999999 km"], "mileage"),
    (["Kia، Rio", "2018", "1", None], "mileage"),
    ([None, "2018", "1", "1 km"], "title"),
]


def _new_ads(spark, cases, code="c"):
    rows = [("f", 1, T(2024, 1, 3, 10, 0, 0, 500000), i, "ad", code, *c[0])
            for i, c in enumerate(cases)]
    return spark.createDataFrame(rows, "feed_id string, poll_seq long, fetched_at timestamp, "
                                 "pos int, type string, code string, title string, year string, "
                                 "price string, mileage string")


# ---------------------------------------------------------------- poll sequence

FX4 = [
    (1, [["ad", "A"], ["banner", None], [None, "B"]], ["A", "B"]),
    (2, [["ad", "B"], ["ad", "C"], ["ad", "C"]], ["C", "C"]),
    (3, [["ad", "B"], ["ad", "C"], ["ad", "C"]], []),
    (4, [["ad", "A"], ["ad", "B"]], ["A"]),
    (5, [["banner", "A"]], []),
    (6, [["ad", "B"], ["ad", "A"]], ["B", "A"]),
    (8, [["Banner", "D"], ["ad", None]], ["D", None]),
]


def _body(items):
    ads = []
    for typ, code in items:
        ad = {"detail": {"code": code, "title": f"Kia، {code}", "year": "2018", "mileage": "1 km"},
              "price": {"price": "1,000"}}
        if typ is not None:
            ad["type"] = typ
        ads.append(ad)
    return json.dumps({"data": {"ads": ads}})


def _pages(spark, polls):
    rows = [("f", seq, T(2024, 1, 3, 10, 0, seq), _body(items)) for seq, items, _ in polls]
    return spark.createDataFrame(rows, schemas.SEARCH_PAGE)


def _emitted(df):
    out = {}
    for r in df.orderBy("poll_seq", "pos").collect():
        out.setdefault(r["poll_seq"], []).append(r["code"])
    return out


def test_new_ads_stream_out_of_order_with_restart(spark):
    work = tempfile.mkdtemp(prefix="fx4-", dir="/tmp")
    src, out = f"{work}/pages", f"{work}/out"
    order = [[FX4[3], FX4[0]], [FX4[1], FX4[2], FX4[1]], [FX4[5], FX4[4], FX4[6]]]
    for i, polls in enumerate(order):
        _pages(spark, polls).coalesce(1).write.mode("append").parquet(src)
        SL.new_listings(spark, src, out, f"{work}/checkpoint")
        SL.new_listings(spark, src, out, f"{work}/checkpoint")
    SL.drain(spark, out)
    listings = SL.read_new_listings(spark, out)
    messages = {r["poll_seq"]: [x["code"] for x in json.loads(r["value"])]
                for r in SL.read_messages(spark, out).collect()}
    want = {seq: [c for c in codes if c is not None] for seq, _, codes in FX4 if codes}
    want = {k: v for k, v in want.items() if v}
    assert messages == want
    assert listings.count() == sum(len(v) for v in want.values())
    assert [r["reason"] for r in SL.read_rejects(spark, out).collect()] == ["code"]


# ---------------------------------------------------------------- message round trip

FX5 = [{"code": "B", "car_name": "206", "car_brand": "پژو", "year": "1399",
        "time": "2024-01-03 10:00:00", "price": "450000000", "mileage": "85000"},
       {"code": "A", "car_name": "Rio", "car_brand": "Kia", "year": "2018",
        "time": "2024-01-03 10:00:00", "price": "0", "mileage": "0"}]


def test_unpack_odd_messages(spark):
    values = ['[{"code": 5, "time": "2024-3-4 9:05:00", "price": null, "flag": true}, "x", '
              '{"code": "k", "time": "2024/03/04 09:05"}]', "[]", "[{'code': 'a'}]", '[{"code": "a"',
              None, '{"code": "a"}']
    env = spark.createDataFrame([(None, None if v is None else v.encode(), "listings", 0, i,
                                  T(2024, 1, 1), 0) for i, v in enumerate(values)], schemas.ENVELOPE)
    rows = L.unpack_listing_messages(env).orderBy("offset", "pos").collect()
    assert [(r["offset"], r["pos"], r["code"], r["time"], r["price"]) for r in rows] == [
        (0, 0, "5", T(2024, 3, 4, 9, 5), None), (0, 2, "k", None, None)]
    rejects = {r["offset"]: r["reason"] for r in L.listing_message_rejects(env).collect()}
    assert rejects == {2: "not_json_array", 3: "not_json_array", 4: "no_value",
                       5: "not_json_array"}


def test_missing_predecessor_is_settled_by_a_drain_until_it_lands(spark):
    work = tempfile.mkdtemp(prefix="gap-", dir="/tmp")
    src, out = f"{work}/pages", f"{work}/out"

    def land(*seqs):
        rows = [("g", s, T(2024, 1, 3, 10, 0) + dt.timedelta(seconds=20 * s),
                 _body([["ad", f"c{s}"], ["ad", "same"]])) for s in seqs]
        spark.createDataFrame(rows, schemas.SEARCH_PAGE).coalesce(1).write.mode("append").parquet(src)
        SL.new_listings(spark, src, out, f"{work}/checkpoint")
        return {r["poll_seq"]: [x["code"] for x in json.loads(r["value"])]
                for r in SL.read_messages(spark, out).collect()}

    decided = {1: ["c1", "same"], 2: ["c2"], 5: ["c5"]}
    assert land(1, 2, 4, 5) == decided
    SL.drain(spark, out)
    assert land(6) == decided | {4: ["c4", "same"], 6: ["c6"]}
    assert land(3) == decided | {3: ["c3"], 4: ["c4"], 6: ["c6"]}


def test_trailing_text_is_not_json(spark):
    # made-up payloads: a complete value followed by more text
    df = _messages(spark, ['{"ad_id":1,"timestamp":"2024-01-03T10:00:00","uuid":"a"} extra',
                           '{"ad_id":1,"timestamp":"2024-01-03T10:00:00","uuid":"a"}  \n'])
    got = {r["offset"]: r["reason"] for r in M.malformed_event_messages(df).collect()}
    assert got == {0: "not_json"}
    env = spark.createDataFrame([(None, b'[{"code": "a"}] x', "listings", 0, 0, T(2024, 1, 1), 0),
                                 (None, b' [{"code": "a"}]\n', "listings", 0, 1, T(2024, 1, 1), 0)],
                                schemas.ENVELOPE)
    assert [r["offset"] for r in L.unpack_listing_messages(env).collect()] == [1]
    assert {r["offset"]: r["reason"] for r in L.listing_message_rejects(env).collect()} == {
        0: "not_json_array"}


def test_view_spike_against_previous_day(spark):
    from adstream.operators import events as E
    # made-up traffic: ad 7 has 2 views an hour for a day, then 40 in one hour;
    # ad 8 has 19 views in one hour (below the minimum)
    base = T(2024, 1, 3)
    rows = [(7, base + dt.timedelta(hours=h, minutes=m), "u") for h in range(24) for m in (0, 30)]
    rows += [(7, base + dt.timedelta(hours=24, seconds=s), "u") for s in range(40)]
    rows += [(8, base + dt.timedelta(hours=5, seconds=s), "u") for s in range(19)]
    views = spark.createDataFrame(rows, schemas.AD_EVENT)
    got = [tuple(r) for r in E.view_spikes(views).collect()]
    assert got == [(7, base + dt.timedelta(hours=24), 40, 2.0)]
