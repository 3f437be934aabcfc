"""Writers: partitioned tables, quarantine tables, message folders, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstream.sources.tables import folder_exists


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``; a rerun replaces only the
    partitions it writes (dynamic partition overwrite), so reruns never
    duplicate rows and other partitions stay."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .format(fmt).save(path))


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` are not stored yet, so a rerun adds nothing."""
    if folder_exists(df.sparkSession, path):
        df = df.join(df.sparkSession.read.parquet(path).select(*keys), keys, "left_anti")
    df.write.mode("append").parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10000) -> None:
    """Append rows to a SQL table over JDBC (one insert batch per ``batch_size``).

    Called from ``foreachBatch`` this is at-least-once: a replayed micro-batch
    is inserted again.  Streams that must be exactly-once write through the
    file sink (or ``streaming.sinks.write_batch``) instead.
    """
    options = dict(properties or {})
    options["batchsize"] = str(batch_size)
    df.write.jdbc(url, table, mode="append", properties=options)


def publish_to_folder(messages: DataFrame, path: str, keys: list[str], topic: str = "listings") -> None:
    """Publish key/value messages to a folder in the broker envelope layout.

    ``keys`` identify a message; one that was published before is left out.
    Offsets continue after the highest one in the folder.
    """
    last = (messages.sparkSession.read.parquet(path).agg(F.max("offset")).first()[0]
            if folder_exists(messages.sparkSession, path) else None)
    start = 0 if last is None else last + 1
    append_new(messages.select(
        *keys, F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + start).alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType")), path, keys)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish key/value messages to a broker topic (needs the Kafka jar)."""
    (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def show_report(report: DataFrame, n: int = 500) -> None:
    """Print the first ``n`` rows of an ordered report (a top-n, not a full sort)."""
    report.show(n, truncate=False)
