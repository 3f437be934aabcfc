"""Approximate counts for large tables: HyperLogLog distinct counts and
heavy hitters.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): they
merge map-side, so a hot ad or day costs one bounded buffer per task instead
of a set of users, and they start in a compact exact list mode, so the many
ads with few viewers cost a few bytes each.  ``lg_k`` sets the size: 2^lg_k
buckets, relative standard error about 1.04 / sqrt(2^lg_k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_viewers_per_ad(views: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct viewers per ad; lg_k 14 gives about 0.8% standard error."""
    kept = views.where(F.col("ad_id").isNotNull() & F.col("uuid").isNotNull())
    return kept.groupBy("ad_id").agg(approx_distinct("uuid", lg_k).alias("viewers_approx"))


def approx_daily_active_users(views: DataFrame, clicks: DataFrame, lg_k: int = 16) -> DataFrame:
    """Distinct users per UTC day over both tables; lg_k 16 gives about 0.4% error."""
    cols = ["timestamp", "uuid"]
    both = views.select(*cols).unionByName(clicks.select(*cols))
    kept = both.where(F.col("uuid").isNotNull() & F.col("timestamp").isNotNull())
    return kept.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        approx_distinct("uuid", lg_k).alias("users_approx"))


def heavy_hitter_ads(views: DataFrame, share: float = 0.01) -> DataFrame:
    """Ads with at least ``share`` of all views, with their view counts.

    Counts per ad are a partial-aggregated group-by; the total is a scalar
    subquery, so no row is brought to the driver.
    """
    kept = views.where(F.col("ad_id").isNotNull())
    total = kept.select(F.count(F.lit(1))).scalar()
    per_ad = kept.groupBy("ad_id").agg(F.count(F.lit(1)).alias("views_approx"))
    return per_ad.where(F.col("views_approx") >= F.lit(share) * total)
