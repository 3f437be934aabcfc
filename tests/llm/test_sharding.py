"""Shards: equal sizes, gapless positions, and maps whose edits move little."""

import tempfile
import zlib

from adstream.llm import sharding
from adstream.sources.versions import latest_version, read_version


def folder():
    return tempfile.mkdtemp(prefix="shards-", dir="/tmp")


def test_every_row_once_in_even_shards(spark, make_docs, odd_rows):
    rows = odd_rows[:7] + [(100 + n, "x" * (n % 97)) for n in range(3000)]
    placed = sharding.shard(make_docs(rows), 7, folder()).collect()
    assert sorted((r.size, r.text_crc32) for r in placed) == sorted(
        (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for _, t in rows)
    for n in range(7):
        held = [r for r in placed if r.shard == n]
        assert sorted(r.position for r in held) == list(range(len(held)))
    light = sorted(sum(r.size for r in placed if r.shard == n) for n in range(7))[:-1]  # one holds a text of 50,000 letters
    assert light[-1] - light[0] < 200


def test_map_edits_move_only_what_they_must(spark, make_docs):
    docs, maps = make_docs([(n, "x" * (n % 50)) for n in range(4000)]), folder()
    placed = sharding.records(docs)
    before, same, grown, shrunk = (
        {r.virtual_slot: (r.shard, r.bytes) for r in sharding.rebalance(placed, shards, maps).collect()}
        for shards in (5, 5, 6, 4))
    assert set(before) == set(range(sharding.SLOTS))
    total = sum(size for _, size in before.values())

    def moved(a, b):
        return sum(b[slot][1] for slot in a if a[slot][0] != b[slot][0]) / total
    assert moved(before, same) < 0.01
    assert moved(same, grown) < 1 / 6 + 0.01
    assert {shard for shard, _ in shrunk.values()} == set(range(4))
    for slots, shards in ((before, 5), (grown, 6), (shrunk, 4)):
        sizes = [sum(size for n, size in slots.values() if n == shard) for shard in range(shards)]
        assert max(sizes) - min(sizes) < 0.01 * total
    assert latest_version(spark, maps) == 3
    assert {r.virtual_slot: r.shard for r in read_version(spark, maps, 0).collect()} == {
        slot: shard for slot, (shard, _) in before.items()}


def test_empty_table(spark, make_docs):
    assert sharding.shard(make_docs([]), 3, folder()).collect() == []
