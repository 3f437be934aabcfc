"""Reading the site's tables.

Tables are Parquet folders or files named after the table under one root
folder.  Reads declare no options beyond the path so that Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstream.session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def ad_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_views")


def ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_clicks")


def event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_messages")


def listing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_messages")


def search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_pages")


def ad_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_listings")


def listing_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_ads")


def hadoop_path(spark: SparkSession, path: str):
    """A path's file system, and the path as Hadoop's class."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return fs.exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that streams will read before anything has landed in it."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def no_rows(spark: SparkSession, schema) -> DataFrame:
    """A table without rows; the limit tells the optimizer, which then drops joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def archived_events(spark: SparkSession, archive_path: str, kind: str) -> DataFrame:
    """One kind ("view" or "click") of the event archive, which is partitioned
    by kind and UTC event date; filters on ``event_date`` prune partitions."""
    ensure_utc(spark)
    return (spark.read.parquet(archive_path)
            .where(F.col("kind") == kind).drop("kind"))


def read_stream(spark: SparkSession, path: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of new files, with a fixed schema.

    ``path`` is a folder that receives new Parquet files, also in folders
    within it, or a single file (read through its folder with a file-name
    filter).
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.option("recursiveFileLookup", "true").parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, *,
              properties: dict | None = None,
              partition_column: str | None = None,
              lower_bound=None, upper_bound=None,
              num_partitions: int | None = None,
              push_down_predicate: bool = True) -> DataFrame:
    """A JDBC table, read in ``num_partitions`` parallel range queries when a
    numeric, date or timestamp ``partition_column`` and its bounds are given.
    Filters on the result are pushed into each query."""
    ensure_utc(spark)
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("pushDownPredicate", str(push_down_predicate).lower()))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", int(num_partitions or 1)))
    return reader.load()


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", **options) -> DataFrame:
    """A broker topic as a stream in the envelope schema (needs the Kafka jar)."""
    ensure_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per broker message.

    A redelivered copy repeats every column of the message, so exact
    duplicates are removed with a hash aggregation on all columns (map-side
    deduplication; no sort of the payloads).
    """
    return messages.distinct()


def distinct_polls(pages: DataFrame) -> DataFrame:
    """One row per poll: a page that landed twice is two identical rows."""
    return pages.distinct()
