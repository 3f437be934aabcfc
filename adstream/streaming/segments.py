"""What earlier micro-batches left behind, kept so that a batch never reads more of it with age.

Batches are merged into segments.  The segment of batch n holds the last w
batches, w being the largest power of two that divides n + 1.  All earlier
batches together are then found in at most as many segments as n has binary
digits, and a row is written again only as often.  A replayed batch replaces
its own segment; segments that later ones cover are removed after a while by
the process that wrote them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adstream.sources.tables import folder_exists, hadoop_path, no_rows

Merge = Callable[[DataFrame], DataFrame]
# Seconds for which readers may go on using a segment that a later one covers.
KEEP_SECONDS = 3600


def covering(batches: int, exists: Callable[[int], bool] = lambda n: True, since: int = 0) -> list[int]:
    """Segments that together hold the batches from ``since`` up to before ``batches``, newest first.

    A segment that does not exist counts as a batch without rows.
    """
    found = []
    while batches > since:
        if exists(batches - 1):
            found.append(batches - 1)
            batches &= batches - 1
        else:
            batches -= 1
    return found


class Segments:
    """A table of merged batches at ``path``; ``merge`` must give the same whether rows are merged at once or in steps."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Merge, keep_seconds: float = KEEP_SECONDS):
        self.spark, self.path, self.schema, self.merge, self.keep_seconds = spark, path, schema, merge, keep_seconds
        self._written, self._covered = set(), []

    def _complete(self, segment: int) -> bool:
        return folder_exists(self.spark, f"{self.path}/{segment}/_SUCCESS")

    def _read(self, segments: list[int]) -> DataFrame:
        if not segments:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{n}" for n in segments])

    def segments_before(self, batch_id: int) -> list[int]:
        """The segments to read for everything before a batch."""
        return covering(batch_id, self._complete) if folder_exists(self.spark, self.path) else []

    def before(self, batch_id: int) -> DataFrame:
        """The rows of all earlier batches; those of different segments are not merged with each other."""
        return self._read(self.segments_before(batch_id))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, merged with the batches that its segment covers."""
        width = (batch_id + 1) & -(batch_id + 1)
        inner = covering(batch_id, self._complete, since=batch_id + 1 - width) if width > 1 else []
        rows = rows.select(self.schema.names)
        merged = self.merge(rows.unionByName(self._read(inner)) if inner else rows)
        merged.write.mode("overwrite").parquet(f"{self.path}/{batch_id}")
        self._written.add(batch_id)
        self._covered += [(time.monotonic(), n) for n in inner]
        self._remove_covered(batch_id)

    def _remove_covered(self, batch_id: int) -> None:
        """Remove own segments that have been covered for long; the newest batch may be replayed and keeps its parts."""
        due = time.monotonic() - self.keep_seconds
        needed = set(covering(batch_id, self._complete))
        for since, n in [c for c in self._covered if c[0] < due and c[1] not in needed]:
            self._covered.remove((since, n))
            if n in self._written:
                fs, folder = hadoop_path(self.spark, f"{self.path}/{n}")
                fs.delete(folder, True)
                self._written.discard(n)

    def last_batch(self) -> int:
        """The newest complete batch, -1 before the first."""
        if not folder_exists(self.spark, self.path):
            return -1
        fs, root = hadoop_path(self.spark, self.path)
        names = (status.getPath().getName() for status in fs.listStatus(root))
        return next((n for n in sorted((int(name) for name in names if name.isdigit()), reverse=True) if self._complete(n)), -1)

    def read(self) -> DataFrame:
        """The whole table, merged."""
        segments = self.segments_before(self.last_batch() + 1)
        return self._read(segments) if len(segments) == 1 else self.merge(self._read(segments))
