"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Both searches, for an anchor's best rows of its own label and for the best rows
of other labels within a band of scores, are exact.  Rows are spread over
groups.  Within a group they are cut into buckets by length, longest first, and
each bucket keeps its unit vectors' coordinates as sorted lists.  An anchor that
needs a score of at least t can only be matched by vectors within a certain
angle, which bounds every coordinate.  The rows within these bounds on the
anchor's largest coordinates are intersected and then scored.  As better rows
are found, t rises and the bounds narrow.  An anchor whose bounds exclude little
is scored against the whole bucket at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstream.session import checkpoint_root

# Rows that are searched together; every anchor is sent once to each such group.
GROUP_ROWS = 4096
BUCKET_ROWS = 1024
# Anchors that are scored together.
BLOCK = 1024
# Coordinates, the largest of an anchor, whose bounds are intersected.
FOCUS = 3
# Bounds that leave more than this share of a bucket are not worth intersecting.
NARROW = 0.25
_SLACK = 1e-9


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers, floor(scale * x); null if the vector or one of its components
    is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~odd, F.transform(x, lambda v: F.floor(v * scale)))


class _Rows:
    """Vectors of one bucket or block of anchors, shorter ones padded with zeros."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.units = vectors / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def sorted_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """For each coordinate, the rows by ascending value, and these values."""
        order = np.argsort(self.units, axis=0, kind="stable").T
        return order, np.take_along_axis(self.units.T, order, axis=1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _feasible(bucket: _Rows, anchors: _Rows, at_least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor's focus coordinates, and the ends of its feasible stretch in their sorted lists."""
    focus = np.argsort(-np.abs(anchors.units), axis=1)[:, :FOCUS]
    needed = at_least / np.maximum(anchors.lengths * bucket.lengths.max(), 1)
    # a score below zero is easier to reach for short vectors, so it excludes none
    angle = np.where(at_least < 0, np.pi, np.arccos(np.clip(needed, -1, 1)))[:, None]
    own = np.arccos(np.clip(np.take_along_axis(anchors.units, focus, axis=1), -1, 1))
    lowest, highest = np.cos(np.minimum(np.pi, own + angle)) - _SLACK, np.cos(np.maximum(0, own - angle)) + _SLACK
    starts, ends = np.zeros_like(focus), np.zeros_like(focus)
    values = bucket.sorted_lists[1]
    for f in np.unique(focus):
        at = focus == f
        starts[at] = np.searchsorted(values[f], lowest[at], "left")
        ends[at] = np.searchsorted(values[f], highest[at], "right")
    return focus, starts, ends


def _matches(bucket: _Rows, anchors: _Rows, at_least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of every pair that scores ``at_least`` the anchor's number."""
    possible = at_least <= anchors.lengths * bucket.lengths.max() + 1
    narrow = np.zeros(len(at_least), dtype=bool)
    if (possible & (at_least > 0)).any():
        focus, starts, ends = _feasible(bucket, anchors, at_least)
        narrow = possible & ((ends - starts).min(axis=1) < NARROW * len(bucket.ids))
    whole = np.flatnonzero(possible & ~narrow)
    scores = anchors.vectors[whole] @ bucket.vectors.T
    a, r = np.nonzero(scores >= at_least[whole, None])
    found = [(whole[a], r, scores[a, r])]
    for a in np.flatnonzero(narrow):
        within = np.zeros(len(bucket.ids), dtype=np.int8)
        for f, start, end in zip(focus[a], starts[a], ends[a]):
            within[bucket.sorted_lists[0][f, start:end]] += 1
        r = np.flatnonzero(within == focus.shape[1])
        score = bucket.vectors[r] @ anchors.vectors[a]
        r, score = r[score >= at_least[a]], score[score >= at_least[a]]
        found.append((np.full(len(r), a), r, score))
    return tuple(np.concatenate(part) for part in zip(*found))


def _search_group(buckets: list[_Rows], anchors: _Rows, low: np.ndarray, high: np.ndarray, same_label: bool,
                  best: int) -> dict:
    """The ``best`` rows of a group for every anchor and band; bands are the columns of ``low`` and ``high``."""
    count, bands = low.shape
    kept = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)) for _ in range(bands)]
    needed = np.where(low <= high, low, np.inf)
    for bucket in buckets:
        a, r, score = _matches(bucket, anchors, needed.min(axis=1))
        ids = bucket.ids[r]
        fits = ((bucket.labels[r] == anchors.labels[a]) == same_label) & (ids != anchors.ids[a])
        a, ids, score = a[fits], ids[fits], score[fits]
        for band in range(bands):
            inside = (score >= needed[a, band]) & (score <= high[a, band])
            if not inside.any():
                continue
            who, what, value = (np.concatenate(both) for both in zip(
                kept[band], (a[inside], ids[inside], score[inside])))
            order = np.lexsort((what, -value, who))
            who, what, value = who[order], what[order], value[order]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            kept[band] = tuple(part[rank < best] for part in (who, what, value))
            last = rank == best - 1
            needed[who[last], band] = value[last]
    who, what, value = (np.concatenate(parts) for parts in zip(*kept))
    band = np.repeat(np.arange(bands), [len(part[0]) for part in kept])
    return {"anchor_id": anchors.ids[who], "band": band.astype(np.int32), "vec_id": what, "score": value.astype(np.int64)}


def _searcher(width: int, bands: int, same_label: bool, best: int):
    """Reads groups that arrive sorted: first their rows, longest first, then the anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, buckets = None, [], []
        for batch in batches:
            groups = batch.column("group").to_numpy()
            is_anchor = batch.column("is_anchor").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((groups[1:] != groups[:-1]) | (is_anchor[1:] != is_anchor[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(groups)]):
                if start == end:
                    continue
                if groups[start] != group:
                    group, parts, buckets = groups[start], [], []
                piece = batch.slice(start, end - start)
                ids, labels = (piece.column(c).to_numpy() for c in ("vec_id", "label"))
                vectors = _matrix(piece.column("vector"), width)
                if not is_anchor[start]:
                    parts.append((ids, labels, vectors))
                    continue
                if parts:
                    rows = [np.concatenate(part) for part in zip(*parts)]
                    buckets = [_Rows(*(part[at:at + BUCKET_ROWS] for part in rows))
                               for at in range(0, len(rows[0]), BUCKET_ROWS)]
                    parts = []
                low, high = (np.where(np.isnan(m := _matrix(piece.column(c), bands)), missing, m)
                             for c, missing in (("low", np.inf), ("high", -np.inf)))
                for at in range(0, len(ids), BLOCK):
                    block = slice(at, at + BLOCK)
                    yield pa.RecordBatch.from_pydict(_search_group(
                        buckets, _Rows(ids[block], labels[block], vectors[block]), low[block], high[block], same_label, best))
    return run


def _best_rows(rows: DataFrame, anchors: DataFrame, width: int, groups: int, bands: int, same_label: bool,
               best: int) -> DataFrame:
    """(anchor_id, band, rank, vec_id, score): the ``best`` rows of ``rows`` for each band of each anchor.

    A band takes scores from ``low`` to ``high``, arrays of ``bands`` numbers
    in ``anchors`` in which NaN stands for a band that takes none.
    """
    columns = ["vec_id", "label", "vector", "length"]
    none = F.array().cast("array<double>")
    sent = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group"), F.lit(False).alias("is_anchor"), *columns,
                       none.alias("low"), none.alias("high")).unionByName(
        anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"),
                       F.lit(True).alias("is_anchor"), *columns, "low", "high"))
    found = (sent.repartition(groups, "group").sortWithinPartitions("group", "is_anchor", F.desc("length"), "vec_id")
             .mapInArrow(_searcher(width, bands, same_label, best), "anchor_id long, band int, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
         most_percent: int = 95, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` holds vec_id, label and vector, an array of whole numbers; rows
    with a null in any of them take no part, and of rows with equal vec_id one
    does (the lowest label and vector).  Vectors may differ in size: the shorter
    one counts as padded with zeros.  A score is the inner product, exact up to
    2^53; higher ones come first, ties by smaller vec_id.

    An anchor's positives are its best other rows of the same label.  Its
    negatives for a positive are the best rows of other labels that score at
    least ``least_percent`` and at most ``most_percent`` of the positive's
    score.  Returns anchor_id, positive_id, rank, negative_id, positive_score
    and negative_score; anchors without positives or negatives have no row.
    """
    checkpoint_root(vectors.sparkSession)
    kept = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
        F.col("label").cast("long").alias("label"), F.col("vector").cast("array<bigint>").alias("vector")).alias("row"))
        .where("vec_id is not null and row.label is not null and row.vector is not null")
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    rows = kept.withColumn("length", length).checkpoint()
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    groups, width = max(1, -(-count // group_rows)), width or 0
    anchors, any_score = rows.where(is_anchor), F.array(F.lit(float("inf")))
    close = _best_rows(rows, anchors.select("*", F.transform(any_score, lambda v: -v).alias("low"), any_score.alias("high")),
                       width, groups, 1, True, positives)
    close = close.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score")).checkpoint()
    scores = close.groupBy("anchor_id").agg(
        F.map_from_entries(F.collect_list(F.struct("band", F.col("positive_score").cast("double")))).alias("scores"))
    in_order = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)),
                           lambda n: F.coalesce(F.try_element_at("scores", n), F.lit(float("nan"))))
    banded = anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).select(
        anchors["*"], F.transform(in_order, lambda s: F.when(F.isnan(s), s).otherwise(F.ceil(s * least_percent / 100))).alias("low"),
        F.transform(in_order, lambda s: F.when(F.isnan(s), s).otherwise(F.floor(s * most_percent / 100))).alias("high"))
    found = _best_rows(rows, banded, width, groups, positives, False, negatives)
    return found.join(close, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
