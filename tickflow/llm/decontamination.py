"""Finds passages of benchmark items in documents.

For every item length, each window of that many words is a candidate place for
an item. Windows in which too few five-word shingles belong to any item of that
length can't reach the similarity asked for and are passed over. The rest get a 128-bit
SimHash of their shingles. Fingerprints are compared through an index of eight
16-bit blocks: if two differ in at most ``RADIUS`` bits, then some block differs in
at most three, and the index lists every item under all block values that near.
So no fingerprint within the radius is missed. Candidates are confirmed by the
exact similarity of their weighted shingles: the sum of lesser counts over the sum
of greater counts.

Defined cases: null and empty texts hold no passage; a document shorter than an
item is compared as a whole; items of fewer than five words, null and empty ones
are too short to tell and match nothing; equal items are each reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.words import hashed_words, in_slices, mix, shingles
from tickflow.session import cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS = 8
NEAR = 3
RADIUS = BLOCKS * (NEAR + 1) - 1
ITEMS_PER_PASS = 2000
FOUND = "array<struct<item_id: bigint, similarity: double, first_word: int, words: int>>"

_MASKS = np.array([sum(1 << b for b in bits) for n in range(NEAR + 1) for bits in combinations(range(16), n)], np.uint16)


def fingerprints(hashes: np.ndarray, begins: np.ndarray, width: int) -> np.ndarray:
    """128-bit SimHash of the ``width`` shingles from each of ``begins``, as eight 16-bit blocks."""
    halves = np.stack([mix(hashes), mix(hashes + np.uint64(1))], 1)
    ones = np.zeros((len(hashes) + 1, 128), np.int32)
    np.cumsum(np.unpackbits(halves.view(np.uint8), axis=1), axis=0, out=ones[1:])
    return np.packbits(2 * (ones[begins + width] - ones[begins]) > width, axis=1).view(np.uint16)


def plain_words(texts: pa.Array) -> pa.Array:
    """Lower-case runs of letters, marks and digits, so that punctuation around a passage doesn't matter."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}]+", " ")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of lesser over sum of greater shingle counts."""
    a_keys, a_counts = np.unique(a, return_counts=True)
    b_keys, b_counts = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(a_keys, b_keys, assume_unique=True, return_indices=True)
    both = int(np.minimum(a_counts[i], b_counts[j]).sum())
    return both / (len(a) + len(b) - both)


class ItemIndex:
    """Items of a benchmark by shingle and by fingerprint block."""

    def __init__(self, items: Iterable[tuple[int, str]]):
        items = [(key, text) for key, text in items if text]
        words = hashed_words(plain_words(pa.array([text for _, text in items], pa.string())))
        hashes, rows = shingles(words, SHINGLE)
        sizes = np.diff(words.rows)
        usable = np.flatnonzero(sizes >= SHINGLE)
        self.keys = [items[i][0] for i in usable]
        self.sizes = sizes[usable]
        self.shingles = [hashes[rows[i] : rows[i + 1]] for i in usable]
        self.known = np.unique(np.concatenate(self.shingles)) if self.shingles else np.zeros(0, np.uint64)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k in ("keys", "sizes", "shingles", "known")}

    @cached_property
    def prints(self) -> np.ndarray:
        return np.concatenate([fingerprints(s, np.zeros(1, int), len(s)) for s in self.shingles])

    @cached_property
    def flags(self) -> np.ndarray:
        """Marks the leading bits of known shingles, to rule out most others at once."""
        flags = np.zeros(1 << 20, bool)
        flags[self.known >> np.uint64(44)] = True
        return flags

    @cached_property
    def lists(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each block: items in order of the values near theirs, and where each value begins."""
        out = []
        for block in self.prints.T:
            values = (block[:, None] ^ _MASKS).ravel()
            order = np.argsort(values, kind="stable")
            out.append((order // len(_MASKS), np.searchsorted(values[order], np.arange((1 << 16) + 1))))
        return out

    def within_radius(self, found: np.ndarray) -> np.ndarray:
        """All items whose fingerprint differs in at most RADIUS bits."""
        near = [items[starts[value] : starts[value + 1]] for value, (items, starts) in zip(found.tolist(), self.lists)]
        near = np.unique(np.concatenate(near))
        return near[np.bitwise_count(self.prints[near] ^ found).sum(1) <= RADIUS]

    @cached_property
    def by_size(self) -> dict[int, np.ndarray]:
        """The shingles of all items of one length."""
        return {size: np.unique(np.concatenate([s for s, n in zip(self.shingles, self.sizes) if n == size])) for size in np.unique(self.sizes).tolist()}

    def matches(self, hashes: np.ndarray, hits: np.ndarray) -> list[dict]:
        """The best window of each item in one text, given its shingles and where they are known."""
        best: dict[int, tuple[float, int, int]] = {}
        reach = max(self.by_size)
        base = max(0, int(hits[0]) - reach)
        hashes, hits = hashes[base : hits[-1] + reach], hits - base
        for size, own in self.by_size.items():
            width = min(size - SHINGLE + 1, len(hashes))
            known = np.zeros(len(hashes) + 1, np.int64)
            known[hits + 1] = np.isin(hashes[hits], own)
            known = np.cumsum(known)
            begins = np.flatnonzero(known[width:] - known[:-width] >= SIMILARITY * width)
            if not len(begins):
                continue
            for at, found in zip(begins.tolist(), fingerprints(hashes, begins, width)):
                for item in self.within_radius(found).tolist():
                    if self.sizes[item] == size and (score := similarity(hashes[at : at + width], self.shingles[item])) >= SIMILARITY:
                        best[item] = max(best.get(item, (0.0, 0, 0)), (score, -at - base, width + SHINGLE - 1))
        return [
            {"item_id": self.keys[item], "similarity": score, "first_word": -at, "words": size} for item, (score, at, size) in sorted(best.items())
        ]

    def search(self, texts: pa.Array) -> list[list[dict]]:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        words = hashed_words(plain_words(texts))
        hashes, rows = shingles(words, SHINGLE)
        if not self.keys or not len(hashes):
            return out
        maybe = np.flatnonzero(self.flags[hashes >> np.uint64(44)])
        hits = maybe[np.isin(hashes[maybe], self.known)]
        texts_hit, begins = np.unique(np.searchsorted(rows, hits, "right") - 1, return_index=True)
        for i, own in zip(texts_hit.tolist(), np.split(hits, begins[1:])):
            if words.rows[i + 1] - words.rows[i] >= SHINGLE:
                out[i] = self.matches(hashes[rows[i] : rows[i + 1]], own - rows[i])
        return out


def searcher(index: ItemIndex) -> Callable[[Column], Column]:
    """A column function from text to the items found in it."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("words", pa.int32())])
        return pa.array([found for part in in_slices(texts) for found in index.search(part)], pa.list_(kind))

    return search


def passes(benchmark: DataFrame) -> Iterator[tuple[Callable[[Column], Column], bool]]:
    """Searches that together cover the benchmark, each over about ITEMS_PER_PASS items, and whether more follow.

    Items are read when their pass is due. A caller that stores what a pass found before
    it asks for the next one holds the items of one pass at a time.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    parts = items.count() // ITEMS_PER_PASS + 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for k in range(parts):
        yield searcher(ItemIndex(items.where(number == k).collect())), k + 1 < parts


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it."""
    found = None
    for search, more in passes(benchmark):
        part = documents.select("doc_id", F.inline(search(F.col("text"))))
        part = cut_lineage(part) if more else part
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found."""
    for search, more in passes(benchmark):
        documents = documents.where(F.size(search(F.col("text"))) == 0)
        documents = cut_lineage(documents) if more else documents
    return documents


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in any document, with its similarity and place."""
    return find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
