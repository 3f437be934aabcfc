"""Event tables read over JDBC from an embedded (in-process) Derby database."""

import tempfile

from adstream.operators import ctr as C
from adstream.plans import ctr
from adstream.sources import tables as T
from adstream.sources.sinks import append_jdbc
from tests.conftest import data_dir

AS_OF = "2024-03-31 00:00:00"


def test_ctr_over_jdbc_equals_parquet(spark):
    db = tempfile.mkdtemp(prefix="derby-", dir="/tmp") + "/events"
    url = f"jdbc:derby:{db};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    views = T.ad_views(spark, data_dir("sf0.01"))
    clicks = T.ad_clicks(spark, data_dir("sf0.01"))
    append_jdbc(views, url, "AD_VIEWS", props)
    append_jdbc(clicks, url, "AD_CLICKS", props)

    def read(table):
        # a parallel read split on the event time
        return T.read_jdbc(spark, url, table, properties=props, partition_column="timestamp",
                           lower_bound="2024-03-01 00:00:00", upper_bound="2024-04-01 00:00:00",
                           num_partitions=4)

    jv, jc = read("AD_VIEWS"), read("AD_CLICKS")
    assert jv.rdd.getNumPartitions() == 4
    assert jv.count() == views.count()
    report = C.ctr_report(jv, jc, AS_OF)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [*IsNotNull(timestamp), *GreaterThanOrEqual(timestamp" in plan
    expected = C.ctr_report(views, clicks, AS_OF)
    assert sorted(map(tuple, report.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert report.count() > 0
    jobs = [(ctr.ctr_report_from_database, C.ctr_report), (ctr.unique_ctr_report_from_database, C.unique_ctr_report)]
    for job, plain in jobs:
        found = job(spark, url, as_of=AS_OF, driver=props["driver"])
        assert found.collect() == plain(views, clicks, AS_OF).collect()


def test_stream_into_jdbc_table(spark):
    from adstream.operators import messages as M
    from adstream.streaming import events as SE
    from tests.conftest import spark_rows
    work = tempfile.mkdtemp(prefix="derby-stream-", dir="/tmp")
    url = f"jdbc:derby:{work}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    src = T.table_path(data_dir("sf0.01"), "event_messages")
    SE.ingest_events_to_jdbc(spark, src, "click", url, "AD_CLICKS", work + "/checkpoint", props)
    # a restart with no new input adds nothing
    SE.ingest_events_to_jdbc(spark, src, "click", url, "AD_CLICKS", work + "/checkpoint", props)
    got = T.read_jdbc(spark, url, "AD_CLICKS", properties=props)
    expected = M.events_of_topic(M.decode_ad_events(T.event_messages(spark, data_dir("sf0.01"))),
                                 "click")
    assert spark_rows(got.select("ad_id", "timestamp", "uuid")) == spark_rows(expected)
