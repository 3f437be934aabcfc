"""Few large files in tables that streams fill with many small ones.

A merge writes the rows of a day's finished batches to new files, beside the
batches, and then stores a list of which files hold each day and up to which
batch.  Readers follow the newest such list and add the batches after it, so
they see each row once before, during and after a merge, also one that broke off.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adstream.sources.tables import hadoop_path
from adstream.sources.versions import latest_version, read_version, seconds_since, write_version
from adstream.streaming.sinks import BATCH, newest_batch, read_batches, written_here

FILE_BYTES = 128 * 1024 * 1024
# Seconds for which readers may go on using files that a merge replaced.
KEEP_SECONDS = 3600
MERGED_DAYS = "day date, folder string, rows long, files int, bytes long, through long"

# Folders of merged files that this process made.
_made: set[str] = set()


def _merges(path: str) -> str:
    # Spark's readers skip names that begin with an underscore
    return f"{path}/_merges"


def merged_days(spark: SparkSession, path: str) -> DataFrame:
    """One row for each merged day: its rows, its files and their bytes, and the last batch that they hold."""
    if latest_version(spark, _merges(path)) is None:
        return spark.createDataFrame([], MERGED_DAYS)
    return read_version(spark, _merges(path))


def _through(days: DataFrame) -> int:
    last = days.agg(F.max("through")).first()[0]
    return -1 if last is None else last


def _files_of(days: DataFrame, schema: StructType) -> DataFrame:
    folders = [r.folder for r in days.select("folder").collect()]  # one short row a day
    if not folders:
        return days.sparkSession.createDataFrame([], schema)
    return days.sparkSession.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a table written by ``write_batch``, from merged files where there are any."""
    days = merged_days(spark, path)
    through = _through(days)
    if through < 0:
        return read_batches(spark, path, schema)
    return _files_of(days, schema).unionByName(read_batches(spark, path, schema, after=through))


def _measured(rows: DataFrame, day: str) -> DataFrame:
    """Rows, files and bytes of each day, as they lie in storage."""
    return (rows.groupBy(F.col(day).alias("day"), "_metadata.file_path")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("size"))
            .groupBy("day").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).cast("int").alias("files"),
                                F.sum("size").alias("bytes")))


def _merge_once(spark: SparkSession, path: str, schema: StructType, day: str, last: int) -> bool:
    """Merge the days that need it, and tell whether there were any."""
    days = merged_days(spark, path).persist()
    through = _through(days)
    new = read_batches(spark, path, schema, after=through, before=last + 1)
    sizes = days.where(F.col("files") > F.ceil(F.col("bytes") / FILE_BYTES)).select("day", "bytes")
    if last > through:
        sizes = sizes.unionByName(_measured(new, day).select("day", "bytes"))
        merged_before = days.join(sizes.select(F.col("day").alias("_day")), F.col("day").eqNullSafe(F.col("_day")), "left_semi")
        sizes = sizes.unionByName(merged_before.select("day", "bytes"))
    sizes = (sizes.groupBy(F.col("day").alias("_day")).agg(F.ceil(F.sum("bytes") / FILE_BYTES).alias("_files"))
             .persist())  # one short row a day
    same = F.col("day").eqNullSafe(F.col("_day"))
    if not sizes.isEmpty():
        folder = f"{path}/_merged/{uuid.uuid4().hex}"
        _made.add(folder)
        rows = _files_of(days.join(sizes, same, "left_semi"), schema).unionByName(new)
        part = F.pmod(F.xxhash64(*schema.names), F.col("_files"))
        name = F.coalesce(F.col("_day").cast("string"), F.lit("none"))
        (rows.join(F.broadcast(sizes), F.col(day).eqNullSafe(F.col("_day"))).withColumn("merged_day", name)
         .repartition("merged_day", part).select(*schema.names, "merged_day")
         .write.partitionBy("merged_day").parquet(folder))
        written = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
        fresh = _measured(written, day).select("day", F.concat(
            F.lit(f"{folder}/merged_day="), F.coalesce(F.col("day").cast("string"), F.lit("none"))).alias("folder"),
            "rows", "files", "bytes")
        kept = days.join(sizes, same, "left_anti").select(*fresh.columns)
        write_version(kept.unionByName(fresh).withColumn("through", F.lit(max(last, through)).cast("long")).coalesce(1),
                      _merges(path))
    found = not sizes.isEmpty()
    sizes.unpersist()
    days.unpersist()
    return found


def merge_days(spark: SparkSession, path: str, schema: StructType, day: str, loading: bool = False) -> None:
    """Merge the files of every day that has batches since its last merge.

    ``day`` is the table's date column.  A day gets at most one file for each
    started ``FILE_BYTES``; small files carry much besides their rows, so a day
    that turns out smaller than it seemed is merged again.  The newest batch is
    left out while the table is ``loading``, since it may be incomplete.
    """
    last = newest_batch(spark, path) - loading
    while last >= 0 and _merge_once(spark, path, schema, day, last):
        pass


def remove_replaced(spark: SparkSession, path: str, keep_seconds: float = KEEP_SECONDS) -> None:
    """Remove files that the newest merge replaced, once no reader can still use them.

    Only files that this process wrote are removed.
    """
    if latest_version(spark, _merges(path)) is None or seconds_since(spark, _merges(path), time.time()) < keep_seconds:
        return
    days = merged_days(spark, path)
    used, through = {r.folder for r in days.select("folder").collect()}, _through(days)
    fs, _ = hadoop_path(spark, path)
    for folder in [f for f in _made if f.startswith(f"{path}/")]:
        merged = [status.getPath() for status in fs.listStatus(hadoop_path(spark, folder)[1]) if status.isDirectory()]
        unused = [p for p in merged if f"{folder}/{p.getName()}" not in used]
        for day in unused:
            fs.delete(day, True)
        if len(unused) == len(merged):
            fs.delete(hadoop_path(spark, folder)[1], True)
            _made.discard(folder)
    for batch in [b for b in written_here(path) if b <= through]:
        for status in fs.globStatus(hadoop_path(spark, f"{path}/*/{BATCH}={batch}")[1]):
            fs.delete(status.getPath(), True)
        written_here(path).discard(batch)
