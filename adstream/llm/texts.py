"""Reading documents and working through their texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; null becomes the empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def lower_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z (and no other letter) lowered."""
    return text.lower().split()


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict[str, object]],
                schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it returns the new columns by name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(function(batch))
    return df.mapInArrow(run, schema)


def chosen_ids(rows: DataFrame, most: int, by: str | None = None) -> DataFrame:
    """The doc_id of at most ``most`` rows, or of so many for each value of ``by``.

    They are those with the smallest hash, so the choice is the same in every
    run.  Hashes are even, so the size of a group tells which of its rows can
    be among them; the others are dropped before any are ranked together.
    """
    groups = F.coalesce(by, F.lit("")) if by else F.lit("")
    ids = rows.select("doc_id", groups.alias("group"), F.xxhash64("doc_id").alias("hash"))
    sizes = ids.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    low = (F.col("hash") / 2.0 ** 64 + 0.5) * F.col("size") <= 2 * most + 100
    rank = F.row_number().over(Window.partitionBy("group").orderBy("hash", "doc_id"))
    return ids.join(sizes, "group").where(low).withColumn("rank", rank).where(F.col("rank") <= most).select("doc_id").distinct()
