"""Click-through-rate jobs over the stored view and click tables.

``as_of`` defaults to now and is resolved once per job, so both tables use
the same cutoff and the comparison reaches the Parquet scan as a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstream.functions.times import DEFAULT_LOOKBACK, cutoff, to_utc
from adstream.operators import ctr as C
from adstream.operators import snapshots as S
from adstream.sources import tables as T
from adstream.sources.sinks import show_report


def _tables(spark, tables_dir):
    return T.ad_views(spark, tables_dir), T.ad_clicks(spark, tables_dir)


def recent_events(spark: SparkSession, tables_dir: str, as_of=None,
                  lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """View and click rows at or after the cutoff, tagged with their kind: the input of every
    CTR report.
    """
    views, clicks = _tables(spark, tables_dir)
    return C.recent_events(views, clicks, as_of, lookback)


def views_per_ad(spark: SparkSession, tables_dir: str, as_of=None,
                 lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """View rows per ad since the cutoff (NULL ad is one row)."""
    views = C.since(T.ad_views(spark, tables_dir), cutoff(as_of, lookback))
    return C.counts_by_ad(views, "count_view")


def clicks_per_ad(spark: SparkSession, tables_dir: str, as_of=None,
                  lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Click rows per ad since the cutoff (NULL ad is one row)."""
    clicks = C.since(T.ad_clicks(spark, tables_dir), cutoff(as_of, lookback))
    return C.counts_by_ad(clicks, "count_click")


def viewers_per_ad(spark: SparkSession, tables_dir: str, as_of=None,
                   lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Distinct viewing users per ad since the cutoff; users compare as exact text."""
    views = C.since(T.ad_views(spark, tables_dir), cutoff(as_of, lookback))
    return C.counts_by_ad(views, "count_unique_uuid_view", distinct=True)


def clickers_per_ad(spark: SparkSession, tables_dir: str, as_of=None,
                    lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Distinct clicking users per ad since the cutoff; users compare as exact text."""
    clicks = C.since(T.ad_clicks(spark, tables_dir), cutoff(as_of, lookback))
    return C.counts_by_ad(clicks, "count_unique_uuid_click", distinct=True)


def ctr_report(spark: SparkSession, tables_dir: str, as_of=None,
               lookback=DEFAULT_LOOKBACK, show: int = 500) -> DataFrame:
    """Views, clicks and CTR per viewed ad over the lookback, best first.

    ``show`` > 0 prints that many rows of the ordered report (the scheduled
    job prints 500).
    """
    views, clicks = _tables(spark, tables_dir)
    report = C.ctr_report(views, clicks, as_of, lookback)
    if show:
        show_report(report, show)
    return report


def ctr_report_from_archive(spark: SparkSession, archive_path: str, as_of=None,
                            lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """The CTR report over the date-partitioned event archive: only the date
    partitions inside the lookback are read."""
    views = T.archived_events(spark, archive_path, "view")
    clicks = T.archived_events(spark, archive_path, "click")
    return C.ctr_report(views, clicks, as_of, lookback)


def unique_ctr_report(spark: SparkSession, tables_dir: str, as_of=None,
                      lookback=DEFAULT_LOOKBACK, show: int = 500) -> DataFrame:
    """Distinct clickers over distinct viewers per viewed ad over the lookback, best first;
    ``show`` > 0 prints that many rows.
    """
    views, clicks = _tables(spark, tables_dir)
    report = C.unique_ctr_report(views, clicks, as_of, lookback)
    if show:
        show_report(report, show)
    return report


def top_ctr_ads(spark: SparkSession, tables_dir: str, as_of=None,
                lookback=DEFAULT_LOOKBACK, n: int = 500) -> DataFrame:
    """The best ``n`` ads of the CTR report, ranked 1..n."""
    views, clicks = _tables(spark, tables_dir)
    return C.top_n(C.ctr_report(views, clicks, as_of, lookback), "CTR", n)


def top_unique_ctr_ads(spark: SparkSession, tables_dir: str, as_of=None,
                       lookback=DEFAULT_LOOKBACK, n: int = 500) -> DataFrame:
    """The best ``n`` ads of the distinct-user CTR report, ranked 1..n."""
    views, clicks = _tables(spark, tables_dir)
    return C.top_n(C.unique_ctr_report(views, clicks, as_of, lookback), "CTR_unique_uuid", n)


def _default_period(start, end):
    """Without a period: the last day of half-hourly snapshots up to now."""
    if end is None:
        now = to_utc(None)
        end = now.replace(minute=(now.minute // 30) * 30, second=0, microsecond=0)
    end = to_utc(end)
    if start is None:
        start = end - DEFAULT_LOOKBACK / 2
    return to_utc(start), end


def ctr_snapshots(spark: SparkSession, tables_dir: str, start=None, end=None,
                  step=S.DEFAULT_STEP, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """The CTR report as a half-hourly scheduler would have produced it at each snapshot time
    from ``start`` to ``end``.
    """
    views, clicks = _tables(spark, tables_dir)
    start, end = _default_period(start, end)
    return S.ctr_snapshots(views, clicks, start, end, step, lookback)


def unique_ctr_snapshots(spark: SparkSession, tables_dir: str, start=None, end=None,
                         step=S.DEFAULT_STEP, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """The distinct-user CTR report at each half-hourly snapshot time from ``start`` to
    ``end``.
    """
    views, clicks = _tables(spark, tables_dir)
    start, end = _default_period(start, end)
    return S.unique_ctr_snapshots(views, clicks, start, end, step, lookback)


def smoothed_ctr_top(spark: SparkSession, tables_dir: str, as_of=None,
                     lookback=DEFAULT_LOOKBACK, prior_clicks: float = 1.0,
                     prior_views: float = 50.0, n: int = 100) -> DataFrame:
    """Top ``n`` ads by CTR shrunk toward a prior, (clicks + a) / (views + b), so ads with few
    views do not dominate.
    """
    views, clicks = _tables(spark, tables_dir)
    return C.smoothed_ctr_top(views, clicks, as_of, lookback, prior_clicks, prior_views, n)


def ctr_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each ad's CTR over the 48 hours before ``as_of`` against the 48 hours before that."""
    views, clicks = _tables(spark, tables_dir)
    return C.ctr_trend(views, clicks, as_of)


def daily_ctr_by_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, clicks and CTR per ad and UTC day over all history."""
    views, clicks = _tables(spark, tables_dir)
    return C.daily_ctr_by_ad(views, clicks)


def hourly_ctr_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-wide views, clicks and CTR by UTC hour of day."""
    views, clicks = _tables(spark, tables_dir)
    return C.hourly_ctr_profile(views, clicks)


def ctr_report_at(spark: SparkSession, tables_dir: str, as_of="2024-03-31 00:00:00",
                  lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """The click-through report for a given time instead of now, for historical tables."""
    return C.ctr_report(*_tables(spark, tables_dir), as_of, lookback)


def _from_database(spark, url, as_of, lookback, driver, num_partitions):
    """Both event tables since the cutoff, read in parallel ranges of the event time."""
    start, end = cutoff(as_of, lookback), to_utc(as_of)
    properties = {"driver": driver} if driver else None
    return [C.since(T.read_jdbc(spark, url, table, properties=properties, partition_column="timestamp",
                                lower_bound=start, upper_bound=end, num_partitions=num_partitions), start)
            for table in ("ad_views", "ad_clicks")]


def ctr_report_from_database(spark: SparkSession, url: str, as_of=None, lookback=DEFAULT_LOOKBACK,
                             driver: str | None = None, num_partitions: int = 8) -> DataFrame:
    """The click-through report over the tables of a SQL database, given by its JDBC URL."""
    return C.order_report(C.ctr(*_from_database(spark, url, as_of, lookback, driver, num_partitions)), "CTR")


def unique_ctr_report_from_database(spark: SparkSession, url: str, as_of=None, lookback=DEFAULT_LOOKBACK,
                                    driver: str | None = None, num_partitions: int = 8) -> DataFrame:
    """The distinct-user report over the tables of a SQL database, given by its JDBC URL."""
    events = _from_database(spark, url, as_of, lookback, driver, num_partitions)
    return C.order_report(C.unique_ctr(*events), "CTR_unique_uuid")
