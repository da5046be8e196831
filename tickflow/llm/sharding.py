"""Placement of documents on shards by a weighted hash tree.

Shards sit in racks and racks in regions. A document descends from the top: at
each level every child draws ``-ln(u) / weight``, where ``u`` comes from a hash of
the document's id and the child's name, and the least draw wins. A child's share
is thus its share of the weight. If one weight changes, only documents that enter
or leave that subtree move; all other draws stay as they are. New capacity is
added as a region of its own, so it takes documents only into itself.

Defined cases: null ids are all placed like one id; repeated rows land on the
same shard and get different slots; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.order import add_start


@dataclass(frozen=True)
class Shard:
    number: int
    region: int
    rack: int
    weight: float = 1.0


def regular_tree(regions: int = 3, racks: int = 2, shards: int = 4) -> list[Shard]:
    """Equal shards, numbered from 0 through all racks of all regions."""
    return [Shard(i, i // (racks * shards), i // shards % racks) for i in range(regions * racks * shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a new region."""
    return [*tree, Shard(max(s.number for s in tree) + 1, max(s.region for s in tree) + 1, 0, weight)]


def _winner(key: Column, children: dict[int, float], *above: int) -> Column:
    """The child with the least weighted draw."""

    def draw(child: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, *(F.lit(name) for name in (*above, child))), 11)
        return -F.log((bits.cast("double") + 0.5) / F.lit(2.0**53)) / F.lit(children[child])

    if len(children) == 1:
        return F.lit(next(iter(children)))
    return F.least(*(F.struct(draw(c).alias("draw"), F.lit(c).alias("child")) for c in children)).getField("child")


def _by_value(column: Column, branches: dict[int, Column]) -> Column:
    out = F.lit(None).cast("int")
    for value, then in branches.items():
        out = F.when(column == value, then).otherwise(out)
    return out


def place(rows: DataFrame, key: str, tree: list[Shard], into: str) -> DataFrame:
    """Adds the shard number of every row as column ``into``."""
    total: Callable[[Callable[[Shard], bool]], float] = lambda member: sum(s.weight for s in tree if member(s))
    regions = sorted({s.region for s in tree})
    racks = {r: sorted({s.rack for s in tree if s.region == r}) for r in regions}
    region, rack = f"{into}_region", f"{into}_rack"
    rows = rows.withColumn(region, _winner(F.col(key), {r: total(lambda s: s.region == r) for r in regions}))
    rows = rows.withColumn(
        rack,
        _by_value(F.col(region), {r: _winner(F.col(key), {k: total(lambda s: (s.region, s.rack) == (r, k)) for k in racks[r]}, r) for r in regions}),
    )
    shards = {
        r: _by_value(F.col(rack), {k: _winner(F.col(key), {s.number: s.weight for s in tree if (s.region, s.rack) == (r, k)}, r, k) for k in racks[r]})
        for r in regions
    }
    return rows.withColumn(into, _by_value(F.col(region), shards)).drop(region, rack)


def number_slots(rows: DataFrame, shard: str, *by: str) -> DataFrame:
    """Adds ``slot``: 0, 1, 2 and so on within each shard, in the order of ``by``.

    All rows are numbered in ranges of about equal size. Equal rows are told
    apart by a number of their own, so they don't crowd one task.
    """
    rows = rows.withColumn("copy", F.monotonically_increasing_id()).withColumn("one", F.lit(1))
    numbered = add_start(rows, "one", "start", shard, *by, "copy")
    first = numbered.groupBy(shard).agg(F.min("start").alias("first"))
    return numbered.join(F.broadcast(first), shard).withColumn("slot", F.col("start") - F.col("first")).drop("copy", "one", "start", "first")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places every document on one of 24 equal shards, and on one of 25 if one were added."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    tree = regular_tree()
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = place(place(rows, "doc_id", tree, "shard"), "doc_id", grown(tree), "grown_shard")
    numbered = number_slots(placed, "shard", "doc_id", "text_crc32", "size")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
