"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from adstream.llm import near_duplicates as nd


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(prints, max_bits=3):
    """The smallest member that each one reaches."""
    left, found = set(prints), {}
    while left:
        group, reached = [], [left.pop()]
        while reached:
            one = reached.pop()
            group.append(one)
            near = {x for x in left if (x ^ one).bit_count() <= max_bits}
            left -= near
            reached += near
        found |= dict.fromkeys(group, group)
    return found


def made_up_documents():
    chance = random.Random(1)
    vocabulary = [f"w{n}" for n in range(300)]
    rows = []
    for base in range(30):
        text = chance.choices(vocabulary, k=200)
        for copy in range(chance.choice([1, 1, 2, 12])):
            for _ in range(chance.randint(0, 3)):
                text = text[:]
                text[chance.randrange(200)] = chance.choice(vocabulary)
            rows.append((1000 - len(rows), " ".join(text).upper() if copy % 2 else "  ".join(text)))
    return rows


def test_groups_equal_a_comparison_of_all_pairs(spark, make_docs, odd_rows):
    rows = made_up_documents() + odd_rows
    found = nd.near_duplicate_groups(make_docs(rows)).collect()
    prints = [plain_simhash(t) for _, t in rows]
    groups = groups_by_all_pairs(prints)
    ids = {}
    for (i, _), p in zip(rows, prints):
        ids.setdefault(p, []).append(i)
    expected = []
    for (i, _), p in zip(rows, prints):
        reachable = [x for member in groups[p] for x in ids[member] if x is not None]
        expected.append((i, f"{p:016x}", min(reachable, default=None)))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert len({c for *_, c in expected}) > 20


def test_long_posting_lists_are_searched_in_blocks(spark):
    chance = random.Random(2)
    near = {(0x1234567800000000 | chance.getrandbits(12)) for _ in range(600)} | {chance.getrandbits(63) for _ in range(50)}
    prints = spark.createDataFrame([(p,) for p in near], "fingerprint long")
    for block in (16, 4096):
        links = [(r.src, r.dst) for r in nd.links(prints, block=block).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        joined = {p: p for p in near}

        def root(p):
            while joined[p] != p:
                p = joined[p]
            return p
        for a, b in links:
            joined[root(a)] = root(b)
        expected = {frozenset(g) for g in groups_by_all_pairs(near).values()}
        found = {}
        for p in near:
            found.setdefault(root(p), set()).add(p)
        assert {frozenset(g) for g in found.values()} == expected


def test_spanning_links_stay_fewer_than_members():
    members = np.unique(np.random.default_rng(0).integers(0, 1 << 10, 400)).astype(np.uint64)
    assert len(nd.spanning_links(members, 3)) == len(members) - 1


def test_one_document_of_each_group_stays(spark, make_docs):
    text = " ".join(f"w{n}" for n in range(100))
    docs = make_docs([(9, text), (3, text), (3, text), (5, "another text"), (None, text), (None, None)])
    kept = nd.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "5", "None", "None"]
    assert nd.keep_one_of_each_group(make_docs([])).count() == 0
