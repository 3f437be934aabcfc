"""Document fingerprints: bottom-k sketches of word shingles.

A text's sketch is the k smallest distinct hashes of its shingles of five
words.  Sketches of parts merge into the sketch of the whole, and two sketches
estimate how alike their texts are (shared shingles over all shingles), how
much of one lies in the other, and how many distinct shingles each has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstream.llm.expressions import let, windows, words

SHINGLE_WORDS = 5
SIZE = 128
# Documents are ordered in at most this many ranges of doc_id.
MAX_RANGES = 100_000
RANGE_ROWS = 1000


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, size: int = SIZE) -> Column:
    """The smallest ``size`` distinct shingle hashes, ascending.

    A text with fewer than five words is one shingle; null texts and texts
    without words have an empty sketch.
    """
    def of_words(w: Column) -> Column:
        return (F.when(F.size(w) >= SHINGLE_WORDS, windows(w, SHINGLE_WORDS))
                .when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>")))

    def smallest(hashes: Column) -> Column:
        # of many hashes only the lowest few can be among the smallest; sort all if repeats leave too few
        share = F.lit(4.0 * size) / F.greatest(F.size(hashes), F.lit(1))
        low = F.filter(hashes, lambda h: h < (share - 0.5) * 2.0 ** 64)
        return F.when(F.size(hashes) <= 8 * size, _smallest(hashes, size)).otherwise(
            let(_smallest(low, size), lambda s: F.when(F.size(s) == size, s).otherwise(_smallest(hashes, size))))
    return let(let(words(text), of_words), smallest)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts taken together."""
    return _smallest(F.concat(a, b), size)


def merge_groups(sketches: DataFrame, keys: list[str], size: int = SIZE) -> DataFrame:
    """(keys, sketch) of each group of rows; only ``size`` hashes a group and task are moved."""
    hashes = sketches.select(*keys, F.explode("sketch").alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
    return (hashes.withColumn("rank", rank).where(F.col("rank") <= size)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias("sketch")))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Distinct shingles of a text: exact below ``size``, else estimated from the largest hash kept."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) / (F.get(a, F.lit(size - 1)) / 2.0 ** 64 + 0.5))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 for two without any."""
    both = F.array_intersect(a, b)
    return let(merge(a, b, size), lambda all_: F.when(F.size(all_) == 0, 1.0).otherwise(
        F.size(F.array_intersect(all_, both)) / F.size(all_)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    def share(r: Column) -> Column:
        n = distinct_shingles(a, size)
        return F.least(F.lit(1.0), r / (1 + r) * (n + distinct_shingles(b, size)) / n)
    return F.when(F.size(a) == 0, 1.0).otherwise(let(resemblance(a, b, size), share))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def fingerprint(docs: DataFrame) -> DataFrame:
    """(doc_id, text, sketch) of every row; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       sketch(F.col("text")).alias("sketch"))


def _limits(docs: DataFrame, ranges: int) -> list[int]:
    """Values of doc_id that cut the rows into about ``ranges`` ranges of equal size."""
    shares = [n / ranges for n in range(1, ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] if shares else None
    return sorted(set(found or []))


def _range_of(doc_id: Column, limits: list[int]) -> Column:
    """How many limits lie below ``doc_id``; -1 without one.  Limits are searched in two steps, by blocks."""
    width = int(len(limits) ** 0.5) + 1
    blocks = [limits[at:at + width] for at in range(0, len(limits), width)]
    if not blocks:
        return F.when(doc_id.isNull(), -1).otherwise(0)

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda limit: limit < doc_id))
    whole = F.greatest(below(F.lit([block[0] for block in blocks])) - 1, F.lit(0))
    return F.when(doc_id.isNull(), -1).otherwise(whole * width + below(F.get(F.array(*map(F.lit, blocks)), whole)))


def with_next(docs: DataFrame) -> DataFrame:
    """``fingerprint`` with next_text and next_sketch: those of the row with
    the next higher doc_id; the last row is followed by the first.

    Rows are ordered within ranges of doc_id, so no task sees them all; the
    first row of each range is also lent to the range before it.  Rows without
    a doc_id come first, rows with equal ones are ordered by their text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = min(MAX_RANGES, docs.count() // RANGE_ROWS + 1)
    at = _range_of(F.col("doc_id"), _limits(docs, ranges))
    firsts = (docs.groupBy(at.alias("range")).agg(F.min("doc_id").alias("first"))
              .select("first", F.lag("range").over(Window.orderBy("range")).alias("before"),
                      F.max("range").over(Window.partitionBy()).alias("last"))
              .select("first", F.coalesce("before", "last").alias("range")))  # at most MAX_RANGES + 1 rows
    own = fingerprint(docs).select("*", at.alias("range"), F.lit(False).alias("lent"))
    begin = docs.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("first")))
    lent = begin.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), sketch(F.col("text")).alias("sketch"),
                        "range", F.lit(True).alias("lent"))
    order = Window.partitionBy("range").orderBy("lent", "doc_id", "text")
    return (own.unionByName(lent)
            .select("*", F.lead("text").over(order).alias("next_text"), F.lead("sketch").over(order).alias("next_sketch"))
            .where(~F.col("lent")).drop("range", "lent"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edit of it whose second half is
    replaced by as much of the next document's beginning, and compare them.

    Null texts count as empty.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next, kept_in_edited
    (how much of the document the edit contains) and distinct_shingles.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    rows = (with_next(docs)
            .select("doc_id", F.length("text").cast("long").alias("n_chars"), "sketch", "next_sketch",
                    edited.alias("edited"))
            .select("*", sketch(F.col("edited")).alias("edited_sketch")))
    own, other = F.col("sketch"), F.col("edited_sketch")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(own).alias("fingerprint"),
        as_text(other).alias("edited_fingerprint"), resemblance(own, other).alias("near_edited"),
        resemblance(own, F.col("next_sketch")).alias("near_next"), containment(own, other).alias("kept_in_edited"),
        distinct_shingles(own).alias("distinct_shingles"))
