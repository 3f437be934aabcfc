"""Tables kept as complete, numbered versions in one folder.

A version is written to a folder of its own and counts once it is complete, so
a reader finds the newest complete version at any moment, whatever a failed or
running write leaves behind.  Versions are never changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from adstream.sources.tables import folder_exists, hadoop_path


def _complete(spark: SparkSession, folder: str) -> dict[int, str]:
    """The folder of each complete version; of two writes of one version, the first by name."""
    (fs, root), found = hadoop_path(spark, folder), {}
    if fs.exists(root):
        for path in sorted(str(status.getPath()) for status in fs.listStatus(root)):
            number = path.rsplit("/", 1)[1].split("-")[0]
            if number.isdigit() and folder_exists(spark, f"{path}/_SUCCESS"):
                found.setdefault(int(number), path)
    return found


def latest_version(spark: SparkSession, folder: str) -> int | None:
    """The number of the newest complete version, None before the first."""
    return max(_complete(spark, folder), default=None)


def write_version(df: DataFrame, folder: str) -> int:
    """Store ``df`` as the next version and return its number."""
    last = latest_version(df.sparkSession, folder)
    number = 0 if last is None else last + 1
    df.write.parquet(f"{folder}/{number}-{uuid.uuid4().hex}")
    return number


def read_version(spark: SparkSession, folder: str, number: int | None = None) -> DataFrame:
    """The newest version, or the given one."""
    complete = _complete(spark, folder)
    if not complete:
        raise FileNotFoundError(f"no complete version of a table in {folder}")
    return spark.read.parquet(complete[max(complete) if number is None else number])


def seconds_since(spark: SparkSession, folder: str, now: float) -> float:
    """How long ago the newest version was completed, ``now`` being in seconds since 1970."""
    complete = _complete(spark, folder)
    fs, done = hadoop_path(spark, f"{complete[max(complete)]}/_SUCCESS")
    return now - fs.getFileStatus(done).getModificationTime() / 1000
