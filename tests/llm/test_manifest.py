"""The dataset manifest against a plain Merkle tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from adstream.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    texts = [None if v is None else str(v) for v in row]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def plain_root(nodes, width):
    while len(nodes) > 1:
        nodes = [digest(*nodes[at:at + width]) for at in range(0, len(nodes), width)]
    return nodes[0]


def documents(odd_rows):
    """Groups of 1 to 70 rows, one without a name, plus odd texts."""
    rows = [(100 * g + n, f"text {n} of {g}", name) for g, (name, size) in enumerate(
        [("b", 1), ("é", 70), (None, 17), ("a", 16), ("", 5)]) for n in range(size)]
    return [(i, t, "odd") for i, t in odd_rows] + rows


@pytest.mark.parametrize("width", [2, 16])
def test_same_tree_and_valid_proofs(spark, make_docs, odd_rows, width):
    rows = documents(odd_rows)
    built = manifest.build(make_docs(rows), COLUMNS, "lang", ["doc_id"], width).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("path"))).withColumn(
        "proof", manifest.path_digest(F.col("path"))).collect()
    assert len(built) == len(rows)
    subroots = []
    for name in sorted({r[2] for r in rows}, key=lambda n: (n is not None, (n or "").encode())):
        leaves = sorted((i is not None, i or 0, plain_leaf((i, name, t))) for i, t, group in rows if group == name)
        subroots.append(plain_root([leaf for _, _, leaf in leaves], width))
        got = [r for r in built if r.lang == name]
        assert sorted(r.leaf for r in got) == sorted(leaf for _, _, leaf in leaves)
        assert {r.subroot for r in got} == {subroots[-1]}
    root = plain_root(subroots, width)
    assert {r.root for r in built} == {r.folded for r in built} == {root}
    for r in built:
        assert r.proof == digest(*[level.before + level.after for level in r.path])


def test_a_changed_row_is_found(spark, make_docs):
    rows = [(n, f"Text {n}", "en") for n in range(40)]
    built = manifest.build(make_docs(rows), COLUMNS, "lang", ["doc_id"])
    for r in built.collect():
        node = plain_leaf((r.doc_id, "en", f"text {r.doc_id}"))
        for level in r.path:
            node = digest(level.before, node, level.after)
        assert node != r.root


def test_empty_table(spark, make_docs):
    assert manifest.build(make_docs([]), COLUMNS, "lang", ["doc_id"]).collect() == []
