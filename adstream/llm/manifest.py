"""Merkle manifest of a dataset: one root digest that proves every row.

Every row is a leaf.  The leaves of a group (such as a source) form a tree, and
the groups' roots form a last tree, whose root stands for the whole dataset.
Each row's proof holds the digests beside its path, from which its leaf leads
to the root; a changed row leads elsewhere.

Trees are built level by level.  The nodes in slot zero of each run of
siblings look up the others by computed index, in an equijoin of the level with
itself, and emit the parent together with the digests below it.  The other
nodes read their siblings from that parent, so a level is joined in as many rows
as it has nodes.  Digests are lower-case hexadecimal SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstream.operators.numbering import number_rows
from adstream.session import checkpoint_root

WIDTH = 16
DIGITS = 64
_PATH = "array<struct<before:string,after:string>>"


def leaf(columns: list[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def _sibling_indices(position: Column, width: int) -> Column:
    """Where the siblings of a node in slot zero are."""
    if width == 2:
        return F.array(position.bitwiseXOR(F.lit(1).cast("long")))
    return F.transform(F.sequence(F.lit(1), F.lit(width - 1)), lambda offset: position + offset)


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The level above ``nodes`` (tree, position, nodes, digest), with the digests ``below`` each node."""
    first = (nodes.where(F.col("position") % width == 0)
             .select("tree", "nodes", "digest", F.col("position").alias("run"),
                     F.explode(_sibling_indices(F.col("position"), width)).alias("position")))
    others = nodes.select("tree", "position", F.col("digest").alias("other"))
    found = first.join(others, ["tree", "position"], "left").groupBy("tree", "run", "nodes", "digest").agg(
        F.array_sort(F.collect_list(F.when(F.col("other").isNotNull(), F.struct("position", "other")))).alias("siblings"))
    below = F.concat("digest", F.array_join("siblings.other", ""))
    return found.select("tree", F.floor(F.col("run") / width).alias("position"),
                        F.ceil(F.col("nodes") / width).alias("nodes"), below.alias("below")).select(
        "*", F.sha2("below", 256).alias("digest"))


def _levels(leaves: DataFrame, width: int) -> list[DataFrame]:
    """Every level of all trees, from the leaves to the last root; a tree ends where one node is left."""
    levels = [leaves]
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        levels.append(_parents(levels[-1].where("nodes > 1"), width).checkpoint())
        most = -(-most // width)
    return levels


def _with_paths(levels: list[DataFrame], roots: DataFrame, width: int) -> DataFrame:
    """The leaves with their ``path``: the digests beside them on each level, then the ``path`` of their
    tree's root as given in ``roots`` (tree, path, and columns to pass on)."""
    passed = roots.columns[1:]
    above = None
    for level in reversed(levels):
        own = level.where("nodes = 1").join(roots, "tree")
        if above is not None:
            slot = (F.col("position") % width).cast("int")
            beside = F.struct(F.substring("below_run", F.lit(1), slot * DIGITS).alias("before"),
                              F.substring("below_run", (slot + 1) * DIGITS + 1, F.lit(width * DIGITS)).alias("after"))
            parents = above.select("tree", F.col("position").alias("run"), F.col("below").alias("below_run"), *passed)
            under = (level.where("nodes > 1").withColumn("run", F.floor(F.col("position") / width))
                     .join(parents, ["tree", "run"])
                     .withColumn("path", F.concat(F.array(beside), "path")).drop("run", "below_run"))
            own = own.unionByName(under)
        above = own
    return above


def with_proofs(rows: DataFrame, group: str, order: list[str], width: int = WIDTH) -> DataFrame:
    """``rows``, which hold a ``leaf`` digest, with ``subroot``, ``root`` and ``path``.

    Leaves are ordered by ``order`` within each value of ``group``, the groups
    by their UTF-8 bytes; nulls come first in both.  Repeated rows are leaves of
    their own, in any order among themselves.  ``path`` has, for every level up
    to ``root``, the digests ``before`` and ``after`` the node.  An empty table
    gives an empty result.
    """
    checkpoint_root(rows.sparkSession)
    # a null group sorts before every text and joins like one
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # written first, since sorting in ranges looks at the rows twice and would read all texts again
    rows = rows.checkpoint()
    leaves = number_rows(rows.select(F.struct("*").alias("row"), tree.alias("tree"), F.col("leaf").alias("digest")),
                         ["tree"], [*[f"row.{c}" for c in order], "digest"], size="nodes")
    levels = _levels(leaves, width)
    subroots = levels[0].where("nodes = 1").select("tree", "digest")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where("nodes = 1").select("tree", "digest"))
    tops = number_rows(subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("group"), "digest"), ["tree"],
                       ["group"], size="nodes")
    top_levels = _levels(tops, width)
    root = top_levels[-1].where("nodes = 1").select("tree", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    proven = _with_paths(top_levels, root, width).select(
        F.col("group").alias("tree"), "path", F.col("digest").alias("subroot"), "root").checkpoint()
    return _with_paths(levels, proven, width).select("row.*", "subroot", "root", "path")


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, start, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all digests in a path, from the leaf's siblings up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def build(docs: DataFrame, columns: list[str], group: str, order: list[str], width: int = WIDTH) -> DataFrame:
    """The manifest of ``docs``: ``group`` and ``order`` columns, leaf, subroot, root and path of every row."""
    rows = docs.select(*dict.fromkeys([group, *order]), leaf([F.col(c) for c in columns]).alias("leaf"))
    return with_proofs(rows, group, order, width)
