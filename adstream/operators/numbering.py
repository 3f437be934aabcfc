"""Gapless row numbers that stay exact and distributed when one group holds most rows.

``row_number`` over a window puts a whole group in one task.  Here rows are
sorted in ranges of (group, order), numbered within their range, and moved on
by the rows that the group has in earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstream.session import checkpoint_root

# monotonically_increasing_id keeps the partition above this bit and the row within it below.
_PARTITION_BIT = 33


def number_rows(df: DataFrame, group: list[str], order: list[str],
                position: str = "position", size: str = "group_size") -> DataFrame:
    """``df`` with each row's 0-based ``position`` in its ``group`` and the group's ``size``.

    Without group columns the whole table is one group.  Nulls form a group of
    their own and come first in ``order``; equal rows are numbered in any
    order.  The sorted rows are written once to the session's checkpoint
    folder, so later steps don't sort again.
    """
    checkpoint_root(df.sparkSession)
    keys = [*group, *order, "_tie"]
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_range", F.shiftright("_at", _PARTITION_BIT)))
    names = {c: f"_group_{n}" for n, c in enumerate(group)}
    counts = ranged.groupBy(*[F.col(c).alias(names[c]) for c in group], F.col("_range").alias("_of")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    ranges = Window.partitionBy(*names.values())
    before = F.sum("_rows").over(ranges.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(*names.values(), "_of", "_first", F.coalesce(before, F.lit(0)).alias("_before"),
                           F.sum("_rows").over(ranges).alias(size))
    same = F.col("_range") == F.col("_of")
    for column, name in names.items():
        same &= F.col(column).eqNullSafe(F.col(name))
    return ranged.join(counts, same).select(
        *df.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias(position), size)
