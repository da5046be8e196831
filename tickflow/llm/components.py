"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import cut_lineage


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _edges(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """One edge per row and pair of columns."""
    return rows.select(F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node each node can reach, as ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b``. In turns, every node hands its least
    neighbour to its greater ones, then to its lesser ones, until all point at
    the least node of their component; the number of turns grows with the
    logarithm of a component's size, and is one if they point there already.
    Nodes without an edge do not appear.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(edges)
    before, now = None, _digest(edges)
    while now != before:
        both = _edges(edges, ("a", "b"), ("b", "a"))
        centre = _least(both).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _edges(large.join(_least(large), "a"), ("a", "least"), ("b", "least"))
        edges = cut_lineage(small.where("a != b").distinct())
        before, now = now, _digest(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
