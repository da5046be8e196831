"""Near-duplicate documents by SetSketch registers and exact verification.

A document is the set of its word shingles. Its sketch has ``REGISTERS`` registers;
each holds the least of one random exponential value per shingle, on a scale
whose steps grow by the factor ``BASE``. Registers of a union are the greater of
two registers, and equal registers tell of similar sets.

1. Rows are numbered. Those with equal sets become one, represented by the least number.
2. Registers are banded. In every band, documents with equal values are tied to
   the least number among them; a tie is kept if the similarity that makes both
   sketches likeliest is high enough. Ties connect documents into families.
3. Within a family all groups are found on the full shingle sets. A task hands on
   one link for each linked document, to the least number of its group. A large family is
   cut into blocks; once its largest group is known, only documents outside it are
   compared across blocks, so a family of copies costs work in proportion to its size.
4. Connected links give the groups.

Defined cases: documents without text or words are linked with nothing; one with
fewer words than a shingle has its whole word sequence as its only shingle;
rows that share an id or have none are documents of their own; of each group one row
stays, the one with the least id, or any of those that share it; an empty table
gives an empty result. Texts of any length are read whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickflow.llm.components import connected_components
from tickflow.llm.row_marks import rows_marked
from tickflow.llm.words import hashed_words, in_slices, mix, shingles
from tickflow.session import cut_lineage

BANDS = 40
ROWS = 6
REGISTERS = BANDS * ROWS
BASE = 1.01
LEAST_FAMILY_SIMILARITY = 0.4
SHINGLES_PER_BLOCK = 500_000
ROW = "near_duplicates_row"
SKETCH = "struct<n_shingles: bigint, set_key: binary, registers: binary, bands: array<bigint>>"


def sketches(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Registers of every text, given the distinct shingles of each.

    Every shingle draws points at exponentially distributed distances, each for
    a random register; so each register sees one exponential value per shingle.
    Points beyond what fills all registers of a text are not drawn.
    """
    sizes = np.diff(rows)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    reach = (math.log(REGISTERS) + 8) * REGISTERS / np.maximum(sizes, 1)
    least = np.repeat(reach / REGISTERS, REGISTERS)
    at, limit, draw = np.zeros(len(hashes)), reach[owner], 0
    while len(hashes):
        draw += 1
        random = mix(hashes + np.uint64(draw * 0x9E3779B97F4A7C15 % (1 << 64)))
        at = at - np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52))
        near = at <= limit
        hashes, at, limit, owner, random = hashes[near], at[near], limit[near], owner[near], random[near]
        np.minimum.at(least, owner * REGISTERS + (mix(random) % np.uint64(REGISTERS)).astype(np.int64), at / REGISTERS)
    return np.clip(np.floor(2000 - np.log(least) / math.log(BASE)), 0, 65535).astype(np.uint16).reshape(len(sizes), REGISTERS)


def _distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sets = [np.unique(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def sketcher(size: int) -> Callable[[Column], Column]:
    """A column function from text to its set's size, key, registers and band values."""

    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        counts, keys, registers, bands = [], [], [], []
        for part in in_slices(texts):
            hashes, rows = _distinct(*shingles(hashed_words(part), size))
            found = sketches(hashes, rows)
            values = np.zeros((len(found), BANDS), np.uint64)
            for k in range(ROWS):
                values = mix(values + found[:, k::ROWS].astype(np.uint64) + np.uint64(k + 1))
            counts.append(np.diff(rows))
            keys += [blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(rows[:-1], rows[1:])]
            registers += [r.tobytes() for r in found]
            bands.append(values.view(np.int64).ravel())
        offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*bands, np.zeros(0, np.int64)])))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*counts, np.zeros(0, np.int64)])), pa.array(keys, pa.binary()), pa.array(registers, pa.binary()), lists],
            ["n_shingles", "set_key", "registers", "bands"],
        )

    return sketch


def likeliest_similarity(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """The similarity that best explains how often registers are greater, less and equal."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (a_size / (a_size + b_size))[:, None]
    v = 1 - u
    similarity = np.linspace(0, 1, 51)[None, :] * np.minimum(u / v, v / u) * 0.999

    def probability(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / math.log(BASE), 1e-12, 1)

    up, down = probability(u - v * similarity), probability(v - u * similarity)
    fit = more * np.log(up) + less * np.log(down) + (a.shape[1] - more - less) * np.log(np.clip(1 - up - down, 1e-12, 1))
    return similarity[np.arange(len(a)), fit.argmax(1)]


@F.arrow_udf(DoubleType())
def estimate(a: pa.Array, b: pa.Array, a_size: pa.Array, b_size: pa.Array) -> pa.Array:
    """Estimated similarity of two sketched sets."""
    left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
    return pa.array(likeliest_similarity(left, right, a_size.to_numpy(), b_size.to_numpy()))


def linked_groups(hashes: np.ndarray, rows: np.ndarray, percent: int, tasks: np.ndarray | None = None) -> np.ndarray:
    """A group number per set; sets connected by ``100 * intersection >= percent * union`` share it.

    A set asks for all sets linked with it, through the places where its elements
    occur. Those found need not ask at first. A link between two groups has an end
    outside the largest group of its task, so only sets outside that one ask
    later. Copies of one text thus cost one question, not one for each pair.
    ``tasks`` numbers sets that can share elements, which stand next to each other.
    """
    n, sizes = len(rows) - 1, np.diff(rows)
    tasks = np.zeros(n, np.int64) if tasks is None else tasks
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]]) if len(order) else order
    held = np.diff(np.append(first, len(order)))
    begin, times = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    begin[order], times[order] = np.repeat(first, held), np.repeat(held, held)
    owners, group = np.repeat(np.arange(n), sizes)[order], np.arange(n)

    def ask(x: int) -> np.ndarray:
        start, count = begin[rows[x] : rows[x + 1]], times[rows[x] : rows[x + 1]]
        spare = sizes[x] - max(1, -(-percent * sizes[x] // 100))  # a linked set lacks at most so many elements
        if not len(count) or np.partition(count, spare)[spare] == 1:
            return np.array([x])
        shared = owners[np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)]
        low = shared.min()
        both = np.bincount(shared - low)
        near = low + np.flatnonzero((both > 0) & (both * (100 + percent) >= percent * (sizes[low : low + len(both)] + sizes[x])))
        if (group[near] != group[x]).any():
            group[np.isin(group, group[near])] = group[x]
        return near

    asked, found = np.zeros(n, bool), np.zeros(n, bool)
    for x in range(n):
        if not found[x]:
            found[ask(x)] = asked[x] = True
    by_size = np.lexsort((np.bincount(group, minlength=n)[group], tasks))
    largest = group[by_size[np.r_[np.diff(tasks[by_size]) != 0, np.ones(min(n, 1), bool)]]]
    for x in np.flatnonzero(~asked & ~np.isin(group, largest)):
        ask(x)
    return group


def _verify(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Ties of linked members to the least of their group within every ``task``."""

    def found(ids: list[int], tasks: list[int], texts: list[str]) -> pa.RecordBatch:
        hashes, rows = _distinct(*shingles(hashed_words(pa.array(texts, pa.string())), size))
        own = np.repeat(mix(np.array(tasks, np.int64).view(np.uint64)), np.diff(rows))
        group = linked_groups(mix(hashes ^ own), rows, percent, np.array(tasks, np.int64))  # equal only within a task
        docs = np.array(ids, np.int64)
        least = np.full(len(docs), np.iinfo(np.int64).max)
        np.minimum.at(least, group, docs)
        linked = docs != least[group]
        return pa.record_batch([pa.array(docs[linked]), pa.array(least[group][linked])], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tasks, texts, held = [], [], [], 0
        for batch in batches:
            for doc, task, text in zip(*(batch.column(c).to_pylist() for c in ("rep", "task", "text"))):
                if held > SHINGLES_PER_BLOCK and task != tasks[-1]:
                    yield found(ids, tasks, texts)
                    ids, tasks, texts, held = [], [], [], 0
                ids.append(doc), tasks.append(task), texts.append(text)
                held += len(text)
        if ids:
            yield found(ids, tasks, texts)

    return members.repartition("task").sortWithinPartitions("task").select("rep", "task", "text").mapInArrow(search, "a bigint, b bigint")


def _number(documents: DataFrame) -> DataFrame:
    """The rows with a number each, stored so that the numbers stay."""
    return cut_lineage(documents.withColumn(ROW, F.monotonically_increasing_id()))


def _with_texts(tasks: DataFrame, texts: DataFrame) -> DataFrame:
    """The tasks with their texts; those of other documents stay where they are."""
    return rows_marked(texts, "rep", tasks).join(tasks, "rep")


def _links(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Ties that connect all linked ``members`` (node, component, n_shingles) of every family.

    First each block of a family is searched by itself, with some members that take part
    in all blocks and so connect groups across them. What is then outside the largest
    group of its family is searched against all of the family's blocks.
    """
    blocks = F.ceil(F.sum("n_shingles") / SHINGLES_PER_BLOCK).cast("int")
    wide = members.groupBy("component").agg(blocks.alias("blocks"), F.count(F.lit(1)).alias("n"))
    members = cut_lineage(members.join(wide, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    one_in = F.least(F.col("blocks") * 8, F.greatest("blocks", F.ceil(F.col("n") / 16)))  # about 16 members or more, and one block at most
    everywhere = (F.col("node") == F.col("component")) | (F.pmod(F.xxhash64("node", F.lit("everywhere")), one_in) == 0)
    tasks = members.select(F.col("node").alias("rep"), "component", F.explode(F.when(everywhere, every).otherwise(F.array("block"))).alias("block"))
    ties = cut_lineage(_verify(_with_texts(tasks.select("rep", F.xxhash64("component", "block").alias("task")), texts), size, percent))
    members = members.where("blocks > 1").drop("n")
    if members.isEmpty():
        return ties

    groups = connected_components(ties).withColumnRenamed("component", "group")
    members = cut_lineage(members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")))
    largest = members.groupBy("component", "group").agg(F.sum("n_shingles").alias("n")).groupBy("component").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    outside = members.join(largest, "component").where("group != largest").drop("largest")
    parts = outside.groupBy("component").agg(blocks.alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")
    asking = outside.join(parts, "component").select("node", "component", part, F.explode(every).alias("block"))
    asked = members.join(parts, "component").select("node", "component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "block")
    tasks = asking.union(asked).distinct().select(F.col("node").alias("rep"), F.xxhash64("component", "part", "block").alias("task"))
    return ties.union(_verify(_with_texts(tasks, texts), size, percent))


def _group(numbered: DataFrame, size: int, percent: int) -> DataFrame:
    """Number, id, set size, least connected id, and whether it stays, for every row."""
    sketched = cut_lineage(numbered.select(F.col(ROW).alias("row"), "doc_id", sketcher(size)(F.col("text")).alias("s")).select("row", "doc_id", "s.*"))
    copies = cut_lineage(sketched.where("set_key is not null").groupBy("set_key").agg(F.min("row").alias("rep"), F.min("doc_id").alias("least_id")))
    sets = rows_marked(sketched.select(F.col("row").alias("rep"), "n_shingles", "registers", "bands"), "rep", copies)

    bands = sets.select("rep", F.posexplode("bands").alias("band", "value"))
    crowded = bands.groupBy("band", "value").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    ties = bands.join(crowded, ["band", "value"]).where("rep != hub").select("rep", "hub").distinct()
    one, two = (sets.select(F.col("rep").alias(k), F.col("registers").alias(f"{k}_registers"), F.col("n_shingles").alias(f"{k}_size")) for k in ("rep", "hub"))
    similarity = estimate(F.col("rep_registers"), F.col("hub_registers"), F.col("rep_size"), F.col("hub_size"))
    ties = ties.join(one, "rep").join(two, "hub").where(similarity >= LEAST_FAMILY_SIMILARITY)
    families = connected_components(ties.select(F.col("rep").alias("a"), F.col("hub").alias("b")))

    members = families.join(sets.select(F.col("rep").alias("node"), "n_shingles"), "node")
    linked = connected_components(_links(numbered.select(F.col(ROW).alias("rep"), "text"), members, size, percent))

    groups = copies.join(linked, copies.rep == linked.node, "left").select("set_key", "least_id", F.coalesce("component", "rep").alias("component"))
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    grouped = sketched.select("row", "doc_id", "n_shingles", "set_key").join(groups.join(least, "component").drop("least_id"), "set_key", "left")
    grouped = cut_lineage(grouped.drop("set_key"))
    stay = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(F.min("row").alias("stays")).select("stays")
    return grouped.join(stay, F.col("row") == F.col("stays"), "left").select(
        "row", "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("component").isNull() | F.col("stays").isNotNull()).alias("kept"),
    )


def group_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For every document its set size, the least id it is connected with, and whether it is the one to keep.

    Two documents are linked if their sets of ``size``-word shingles share at
    least ``percent`` of their union.
    """
    return _group(_number(documents.select("doc_id", "text")), size, percent).drop("row")


def drop_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of connected ones, and all that are connected with none."""
    numbered = _number(documents)
    extra = _group(numbered, size, percent).where("not kept").select(F.col("row").alias(ROW))
    return rows_marked(numbered, ROW, extra, "left_anti").select(*documents.columns)


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups all documents by links on four-word shingles and marks the one to keep of each group."""
    return group_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), size=4)
