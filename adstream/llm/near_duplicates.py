"""Near duplicates by SimHash fingerprints.

A document's 64-bit fingerprint takes, bit by bit, the majority of its
shingles' hashes.  Two documents are linked when their fingerprints differ in
few bits.

An inverted index over byte positions finds the links.  Fingerprints that
differ in at most three bits agree in at least five of their eight bytes, and
so in three bytes of one half.  The index therefore files each distinct
fingerprint under the eight choices of three bytes within a half.  For
fingerprints filed together the bytes they share are tallied, pairs below the
guaranteed five are dropped, and the rest are verified bit by bit.

Posting lists are not expanded into all their pairs.  A search through the
list links each fingerprint to one that was reached before it, which keeps
every group connected with fewer links than members.  Long lists are cut into
blocks and every pair of blocks is searched on its own, so no task holds more
than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstream.llm.texts import lower_words, map_batches, utf8
from adstream.operators.components import connected_components
from adstream.session import checkpoint_root

HASH_SEED = 42
BYTES = 8
# Fingerprints of one posting list that are searched together.
BLOCK = 4096
# Shingle hashes whose bits are counted at once, which bounds memory for very long texts.
CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The fingerprint of a text, as a signed 64-bit number.

    Shingles are ``shingle_words`` consecutive words joined by single spaces,
    repeats included; a text with fewer words is one shingle, a text without
    words has fingerprint zero.
    """
    words = lower_words(text)
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], HASH_SEED) for i, j in
                       zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())],
                      dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at:at + CHUNK].view(np.uint8).reshape(-1, BYTES), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; a null text counts as empty."""
    def of(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0),
                "fingerprint": pa.array([simhash(t, shingle_words) for t in utf8(batch.column(1))], pa.int64())}
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), of, "doc_id long, fingerprint long")


def _byte_masks() -> list[int]:
    """Masks of three bytes within one half, as signed 64-bit numbers."""
    halves = (range(BYTES // 2), range(BYTES // 2, BYTES))
    masks = [sum(0xFF << (8 * at) for at in three) for half in halves for three in combinations(half, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    differing = others ^ one
    shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    near = shared >= BYTES - max_bits
    near[near] = np.bitwise_count(differing[near]) <= max_bits
    return near


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect ``members`` exactly as all links within ``max_bits`` would."""
    links, left = [], members
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _near(one, left, max_bits)
            if near.any():
                links += [(one, other) for other in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def _search(max_bits: int):
    """Search posting lists that arrive sorted by their key; a list may go on in the next batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_keys, kept = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            two = starts[sizes == 2]  # by far the most lists; compared in one go
            differing = values[two] ^ values[two + 1]
            near = two[np.bitwise_count(differing) <= max_bits]
            links = [np.stack([values[near], values[near + 1]], axis=1)]
            for at, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                if more := spanning_links(values[at:at + size], max_bits):
                    links.append(np.array(more, dtype=np.uint64))
            links = np.concatenate(links).view(np.int64)
            return pa.RecordBatch.from_pydict({"src": links[:, 0].copy(), "dst": links[:, 1].copy()})

        for batch in batches:
            keys = np.concatenate([kept_keys, batch.column(0).to_numpy()])
            values = np.concatenate([kept, batch.column(1).to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            cut = int(np.flatnonzero(keys == keys[-1])[0])
            kept_keys, kept = keys[cut:], values[cut:]
            if cut:
                yield found(keys[:cut], values[:cut])
        if len(kept):
            yield found(kept_keys, kept)
    return run


def links(prints: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """(src, dst) links that connect all of ``prints`` (distinct fingerprints)
    that differ in at most ``max_bits`` bits, directly or through others."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees matches for at most 3 differing bits")
    fp = F.col("fingerprint")
    filed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(n).alias("bytes"), fp.bitwiseAND(F.lit(mask)).alias("value"))
        for n, mask in enumerate(_byte_masks())])).alias("list"))
    long_lists = (filed.groupBy("list").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
                  .select("list", F.ceil(F.col("size") / block).alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    searched = (filed.join(long_lists, "list")
                .withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select(F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
                        "fingerprint"))
    return (searched.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_search(max_bits), "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``max_bits`` differing bits, the row's own included; it is null
    when no row of the group has a doc_id.  Texts without words all have
    fingerprint zero and are linked like any other.  Repeated rows are
    returned as often as they occur; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    signed = fingerprints(docs, shingle_words).checkpoint()
    prints = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(links(prints.select("fingerprint"), max_bits))
    grouped = (prints.join(groups, F.col("fingerprint") == F.col("v"), "left")
               .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = grouped.join(firsts, "component").select("fingerprint", "component_id")
    return signed.join(ids, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group,
    once even if its row is repeated.  Rows without a doc_id stay as they are:
    nothing tells them apart."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    chosen = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))
