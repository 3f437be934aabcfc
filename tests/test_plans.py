"""Physical-plan properties: pushed filters, pruned columns, no Python in
batch plans, and the number of shuffles of the main reports."""

import pytest

from adstream.functions.json_values import END
from adstream.operators import messages as M
from adstream.plans import ctr, events, listings, messages
from adstream.sources import tables as T
from tests.conftest import data_dir

AS_OF = "2024-03-31 00:00:00"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_reaches_the_scan_and_columns_are_pruned(spark):
    plan = _plan(ctr.ctr_report(spark, data_dir("sf0.01"), as_of=AS_OF, show=0))
    assert "GreaterThanOrEqual(timestamp,2024-03-29 00:00:00.0)" in plan
    # the event-count report never reads the user column
    assert "ReadSchema: struct<ad_id:int,timestamp:timestamp>" in plan
    assert "uuid" not in plan


def test_ctr_report_shuffles_once_before_the_sort(spark):
    plan = _plan(ctr.ctr_report(spark, data_dir("sf0.01"), as_of=AS_OF, show=0))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


def test_top_n_is_a_top_k_not_a_full_sort(spark):
    df = ctr.top_ctr_ads(spark, data_dir("sf0.01"), as_of=AS_OF, n=10)
    assert "TakeOrderedAndProject" in _plan(df)


@pytest.mark.parametrize("job", [
    lambda s, d: ctr.unique_ctr_report(s, d, as_of=AS_OF, show=0),
    lambda s, d: ctr.ctr_snapshots(s, d, start="2024-03-29 00:00:00", end="2024-03-30 00:00:00"),
    messages.decode_ad_events, messages.malformed_event_messages, events.user_sessions,
    events.view_to_click_latency, events.coview_pairs, listings.current_listings,
    listings.unpack_listing_messages
    ])
def test_batch_plans_run_no_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for op in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
               "MapInPandas"):
        assert op not in plan


def test_snapshot_scan_is_bounded_on_both_sides(spark):
    plan = _plan(ctr.ctr_snapshots(spark, data_dir("sf0.01"), start="2024-03-29 00:00:00",
                                   end="2024-03-30 00:00:00"))
    assert "GreaterThanOrEqual(timestamp,2024-03-27 00:00:00.0)" in plan
    assert "LessThan(timestamp," in plan


def test_message_dedupe_is_a_hash_aggregate(spark):
    plan = _plan(messages.decode_ad_events(spark, data_dir("sf0.01")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


@pytest.mark.parametrize("job", [
    lambda s, d: messages.late_event_messages(s, d), lambda s, d: messages.ctr_restatements(s, d),
    lambda s, d: messages.live_ctr_from_messages(s, d, as_of=AS_OF),
    lambda s, d: M.malformed_event_messages(T.event_messages(s, d))])
def test_messages_are_parsed_once_under_filters(spark, job):
    plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    parsing = [line for line in plan.splitlines() if END in line]
    assert len(parsing) == 1 and "Project" in parsing[0]


def test_pairs_of_ads_are_not_sent_between_tasks(spark):
    plan = _plan(events.coview_pairs(spark, data_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 3 and "hashpartitioning(ad_a" not in plan


def test_related_ads_take_each_pair_once_for_both_ads(spark):
    plan = _plan(events.related_ads_top10(spark, data_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange hashpartitioning") == 4


def test_recommendations_form_pairs_once(spark):
    plan = _plan(events.recommended_ads(spark, data_dir("sf0.01")))
    assert plan.count("FileScan parquet") <= 3 and plan.count("Exchange hashpartitioning") <= 10
