"""A message topic kept in shared storage, with publishers that add to it and readers that start at its end.

The topic's messages lie as broker envelopes in one or more folders.  A
publisher writes each of its batches as one folder and numbers the messages
from a start that it stored before its first one, so a batch that is published
again carries the same offsets and readers drop the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstream.operators.numbering import number_rows
from adstream.sources import schemas
from adstream.sources.tables import folder_exists, make_folder, no_rows, read_stream
from adstream.sources.versions import latest_version, read_version, write_version

# Offsets set aside for one batch; the upper half is for messages published after it, before the next.
BATCH_OFFSETS = 1 << 32


def stored_ends(spark: SparkSession, folders: list[str], path: str) -> dict[tuple[str, int], int]:
    """Where each (topic, partition) ended when this was first asked; kept at ``path`` for restarts."""
    if latest_version(spark, path) is None:
        found = [folder for folder in folders if folder_exists(spark, folder)]
        messages = (spark.read.schema(schemas.ENVELOPE).option("recursiveFileLookup", "true").parquet(*found) if found
                    else no_rows(spark, schemas.ENVELOPE))
        write_version(messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")), path)
    return {(r.topic, r.partition): r.next_offset for r in read_version(spark, path, 0).collect()}


def publish(messages: DataFrame, folder: str, name: str, topic: str, first_offset: int, order: list[str]) -> None:
    """Write one batch of key/value messages to a topic's ``folder``, numbered in ``order``; a replay replaces it."""
    messages = messages.persist()  # sorting them in ranges reads them twice
    envelope = number_rows(messages, [], order).select(
        *order, F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"), (F.col("position") + first_offset).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    messages.unpersist()
    envelope.write.mode("overwrite").parquet(f"{folder}/{name}")


def is_new(ends: dict[tuple[str, int], int]) -> Column:
    """The message lies at or after the given ends; partitions without one are new as a whole."""
    new = F.lit(True)
    for (topic, partition), end in ends.items():
        new &= ~((F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") < end))
    return new


def read_from_end(spark: SparkSession, folders: list[str], path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream that begins at its end of the first call, which is kept at ``path``."""
    ends = stored_ends(spark, folders, path)
    for folder in folders:
        make_folder(spark, folder)
    first, *others = [read_stream(spark, folder, schemas.ENVELOPE, max_files_per_trigger) for folder in folders]
    for other in others:
        first = first.unionByName(other)
    return first.where(is_new(ends))
