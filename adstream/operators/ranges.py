"""Ranges of whole numbers, kept as few rows as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_ranges(ranges: DataFrame, keys: list[str], step: int = 1) -> DataFrame:
    """Ranges ``first`` .. ``last`` of each key, those that overlap or are ``step`` apart joined into one."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > before + step, F.lit(True))
    return (ranges.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(order))
            .groupBy(*keys, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run"))
