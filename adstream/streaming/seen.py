"""Which messages or polls a stream has seen, however late or often they land.

Each is numbered within its source, such as a topic's partition or a feed.
Numbers that were seen are kept as ranges, so a source without gaps takes a few
rows, not one for each message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adstream.operators.ranges import join_ranges
from adstream.streaming.segments import Segments

# Ranges are cut at multiples of this, so that the numbers of one source are checked by many tasks.
BLOCK = 1 << 16


def _block(number: Column) -> Column:
    return F.floor(number / BLOCK)


class Seen:
    """Ranges of the last of ``keys``, a number, for each value of the others."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str]):
        *self.source, self.number = keys
        ranges = StructType([*[schema[c] for c in self.source], StructField("first", LongType()), StructField("last", LongType())])
        self.segments = Segments(spark, path, ranges, self._joined)

    def _joined(self, ranges: DataFrame) -> DataFrame:
        """Ranges that touch as one."""
        return join_ranges(ranges.withColumn("block", _block(F.col("first"))), [*self.source, "block"]).drop("block")

    def _ranges(self, batches: int) -> DataFrame:
        return self.segments.before(batches).withColumn("block", _block(F.col("first")))

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a batch that no earlier batch had, each once.

        Rows and known ranges are sorted together, so a row is known if a range
        that begins before it reaches it, and a copy if it follows its like.
        """
        known = self._ranges(batch_id)
        if self.segments.segments_before(batch_id):
            low, high = batch.agg(F.min(self.number), F.max(self.number)).first()
            known = known.where((F.col("last") >= low) & (F.col("first") <= high))
        else:  # nothing to look through, so one number tells as much as all
            low = batch.select(self.number).where(F.col(self.number).isNotNull()).first()
        if low is None:
            return batch.limit(0)
        number = F.col(self.number).cast("long")
        rows = batch.select(*[F.col(c).alias(f"key_{n}") for n, c in enumerate(self.source)], number.alias("first"),
                            number.alias("number"), F.struct("*").alias("row"))
        both = rows.unionByName(known.select(*[F.col(c).alias(f"key_{n}") for n, c in enumerate(self.source)], "first", "last"),
                                allowMissingColumns=True)
        earlier = (Window.partitionBy(*[c for c in rows.columns if c.startswith("key_")], _block(F.col("first")))
                   .orderBy("first", F.col("number").isNotNull()).rowsBetween(Window.unboundedPreceding, -1))
        reached = F.greatest(F.max("last").over(earlier), F.max("number").over(earlier))
        return (both.withColumn("reached", reached)
                .where(F.col("row").isNotNull() & F.coalesce(F.col("number") > F.col("reached"), F.lit(True))).select("row.*"))

    def add(self, fresh: DataFrame, batch_id: int) -> None:
        number = F.col(self.number).cast("long")
        self.segments.add(fresh.select(*self.source, number.alias("first"), number.alias("last")), batch_id)

    def with_neighbour(self, rows: DataFrame, offset: int, name: str, batches: int) -> DataFrame:
        """``rows`` with ``name``: whether the number ``offset`` away was seen before batch ``batches``."""
        other = F.col(self.number) + offset
        ranges = self._joined(self.segments.before(batches)).select(
            *[F.col(c).alias(f"_{c}") for c in self.source], "first", "last", _block(F.col("first")).alias("_block"))
        match = (F.col("_block") == _block(other)) & other.between(F.col("first"), F.col("last"))
        for c in self.source:
            match &= F.col(c) == F.col(f"_{c}")
        return rows.join(ranges, match, "left").withColumn(name, F.col("first").isNotNull()).select(*rows.columns, name)
