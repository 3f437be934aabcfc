"""Connected components of a graph given by its links.

Alternating star contraction: each round links every vertex's neighbours to
the smallest vertex it knows, first for larger neighbours, then for smaller
ones, until each component is a star around its smallest vertex.  The number
of links never grows, rounds grow with the logarithm of the longest path, and
the loop ends only when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstream.session import checkpoint_root


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each (a, b) with the smallest b of its a; a vertex with very many
    links is counted across tasks and joined back, not gathered into one."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("smallest")), "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_to_smallest(both).where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "smallest").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from the larger to the smaller vertex."""
    near = _to_smallest(links)
    return (near.where(F.col("b") != F.col("smallest"))
            .select(F.col("b").alias("a"), F.col("smallest").alias("b"))
            .unionByName(near.select("a", F.col("smallest").alias("b"))).distinct())


def _state(links: DataFrame) -> tuple:
    """Count and checksum of a set of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(v, component) for every linked vertex; component is its smallest vertex.

    Links with a null end are ignored; a vertex linked only to itself is its
    own component.  Every round is checkpointed to the session's checkpoint
    folder, which cuts the lineage and survives lost executors.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
             .where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct().checkpoint())
    alone = edges.where("a = b").select("a", "b")
    links = edges.where("a > b")
    before = None
    while (now := _state(links)) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    stars = links.unionByName(links.select(F.col("b").alias("a"), "b")).unionByName(alone)
    return stars.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("component"))
