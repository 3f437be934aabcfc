"""Reports over the date-partitioned event archive read only the window's partitions."""

import tempfile

from adstream.plans import ctr, events
from tests.conftest import data_dir, spark_rows

AS_OF = "2024-03-31 00:00:00"


def test_ctr_from_archive_prunes_dates_and_matches(spark):
    out = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    events.archive_events_by_day(spark, data_dir("sf0.01"), output_dir=out)
    report = ctr.ctr_report_from_archive(spark, out + "/archive", as_of=AS_OF)
    plan = report._jdf.queryExecution().executedPlan().toString()
    # both scans list only the window's date partitions of their kind
    assert plan.count("(kind#") >= 2
    assert plan.count(">= 2024-03-29)]") >= 2
    expected = ctr.ctr_report(spark, data_dir("sf0.01"), as_of=AS_OF, show=0)
    assert spark_rows(report) == spark_rows(expected)


def test_ctr_over_ingested_tables_prunes_dates(spark):
    from adstream.operators import ctr as C
    from adstream.operators import messages as M
    from adstream.sources import tables as T
    from adstream.streaming import events as SE
    work = tempfile.mkdtemp(prefix="ingested-", dir="/tmp")
    src = T.table_path(data_dir("sf0.01"), "event_messages")
    for topic in ("view", "click"):
        SE.ingest_events(spark, src, topic, f"{work}/{topic}", f"{work}/{topic}-checkpoint")
    views = SE.read_event_table(spark, f"{work}/view")
    clicks = SE.read_event_table(spark, f"{work}/click")
    report = C.ctr_report(views, clicks, AS_OF)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count(">= 2024-03-29)]") >= 2
    decoded = M.decode_ad_events(T.event_messages(spark, data_dir("sf0.01")))
    expected = C.ctr_report(M.events_of_topic(decoded, "view"), M.events_of_topic(decoded, "click"),
                            AS_OF)
    assert spark_rows(report) == spark_rows(expected)
