"""Writing micro-batches so that a replay or a restart changes nothing.

Every batch writes under its own ``batch_id``; a replayed batch replaces its
own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adstream.sources.tables import folder_exists, hadoop_path, no_rows

BATCH = "batch_id"
# Batches that this process wrote, by table.
_written: dict[str, set[int]] = {}


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under ``batch_id=<id>`` partitions.

    Dynamic partition overwrite replaces exactly the partitions this batch
    writes, so replaying the batch after a failure leaves one copy.
    """
    parts = list(partition_by or []) + [BATCH]
    (df.withColumn(BATCH, F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))
    written_here(path).add(batch_id)


def written_here(path: str) -> set[int]:
    """The batches of a table that this process wrote and has not removed."""
    return _written.setdefault(path, set())


def newest_batch(spark: SparkSession, path: str) -> int:
    """The highest batch in a table partitioned by one column and the batch, -1 before the first."""
    fs, found = hadoop_path(spark, f"{path}/*/{BATCH}=*")
    names = [status.getPath().getName() for status in fs.globStatus(found) or []]
    return max((int(name.split("=")[1]) for name in names), default=-1)


def read_batches(spark: SparkSession, path: str, schema: StructType, after: int | None = None,
                 before: int | None = None) -> DataFrame:
    """The rows written by ``write_batch``, without the batch id, of batches
    ``after`` one and ``before`` another; empty until the first batch lands."""
    if not folder_exists(spark, path):
        return no_rows(spark, schema)
    df = spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType())])).parquet(path)
    if after is not None:
        df = df.where(F.col(BATCH) > after)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df.select(*[f.name for f in schema.fields])
