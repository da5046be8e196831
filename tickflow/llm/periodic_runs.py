"""Stretches of text that repeat one passage over and over, found as runs of words.

A run is a stretch of words with a smallest period that no neighbour extends. Its
repeating part, turned the right way, is a Lyndon word under the order of the words or
under the reverse order, and the longest Lyndon word that begins at that place. So the
longest Lyndon words under both orders give all runs:

1. Places that can't hold a long run are left out: each word of a run, after the
   first period, occurs again within one period.
2. Blocks of words are grouped and the greatest group is worked off first: its blocks
   join the lesser block to their left, which moves to a group just above its old
   one. This is the first phase of Baier's suffix sorter; how long a block is when its
   turn comes is the length of the longest Lyndon word at its place.
3. A Lyndon word that is followed by its like is extended to both sides as far as words
   one period apart are equal.

Defined cases: a null or empty text, and one of white space only, has no run and
collapses to an empty text; a text of any length is searched whole; repeated rows have
the same runs; several runs of the same length are all reported; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POWERS = 4
LEAST_WORDS = 6
RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place; ``ranks`` are 0 to m - 1, each in use."""
    n, m = len(ranks), max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(m)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    below, above = list(range(-1, m - 1)), list(range(1, m + 1))
    group, length, begin_of_end = list(ranks), [1] * n, list(range(n))
    top = m - 1
    while top >= 0:
        joined, end = defaultdict(list), 0
        for i in members[top]:
            if i < end or group[i] != top:
                continue  # within the last stretch of equal blocks, or in a higher group by now
            size, end = length[i], i + length[i]
            while end < n and group[end] == top:
                end += size
            left = begin_of_end[i - 1] if i else -1
            if left >= 0 and group[left] >= 0:
                begin_of_end[end - 1], length[left] = left, end - left
                joined[group[left], end - i].append(left)
            else:
                for block in range(i, end, size):  # nothing lesser to the left: these stay
                    group[block] = -1
        for (old, _), blocks in sorted(joined.items(), key=lambda item: -item[0][1]):
            new = len(members)
            members.append(blocks)
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
            for block in blocks:
                group[block] = new
        top = below[top]
    return length


def _stretches(words: np.ndarray, powers: int) -> Iterator[tuple[int, int]]:
    """Bounds of the places that may hold a run, by how soon each word recurs."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    same = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    gap = np.full(n, n + 1)
    gap[order[same + 1]] = order[same + 1] - order[same]
    found, reach = [], 1
    while (reach // 2 + 1) * powers <= n:
        period = reach // 2 + 1  # the least of this turn; the greatest is ``reach``
        near = np.concatenate([[False], gap <= reach, [False]])
        edges = np.flatnonzero(near[1:] != near[:-1])
        begins, ends = edges[::2], edges[1::2]
        long = ends - begins >= (powers - 1) * period
        found += zip((begins[long] - reach).tolist(), ends[long].tolist())
        reach *= 2
    begin, end = 0, 0
    for a, b in sorted(found):
        if a > end:
            if end:
                yield begin, end
            begin = a
        end = max(end, b)
    if end:
        yield max(begin, 0), end


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches have in common from their beginnings on."""
    at, size = 0, 16
    while True:
        x, y = a[at : at + size], b[at : at + size]
        m = min(len(x), len(y))
        different = np.flatnonzero(x[:m] != y[:m])
        if len(different):
            return at + int(different[0])
        at += m
        if m < size:
            return at
        size *= 4


def find_runs(words: np.ndarray, powers: int = POWERS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least ``powers`` periods and ``least`` words, by start and period.

    ``words`` holds a number for each word, equal for equal words; ``powers`` is 3 or more.
    """
    runs = set()
    for begin, end in _stretches(words, powers):
        ranks = np.unique(words[begin:end], return_inverse=True)[1]
        for order in (ranks, ranks.max() - ranks):
            periods = np.array(lyndon_lengths(order.tolist()))
            place = np.arange(len(periods))
            followed = place[place + periods < len(periods)]
            followed = followed[periods[followed + periods[followed]] == periods[followed]]
            reached: dict[int, int] = {}
            for i, period in zip((followed + begin).tolist(), periods[followed].tolist()):
                if i + period <= reached.get(period, 0):
                    continue  # lies within the last run of this period
                start = i - _common(words[:i][::-1], words[: i + period][::-1])
                reached[period] = i + period + _common(words[i:], words[i + period :])
                length = reached[period] - start
                if length >= max(least, powers * period):
                    runs.add((start, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def run_finder(powers: int = POWERS, least: int = LEAST_WORDS) -> Callable[[Column], Column]:
    """A column function from text to its runs, and to the text with one period left of each.

    Words are what ASCII white space parts; the collapsed text joins the kept ones by a space.
    """

    @F.arrow_udf(RUNS)
    def find(texts: pa.Array) -> pa.Array:
        found, collapsed = [], []
        for text in texts.cast(pa.large_binary()):
            words = text.as_py().split() if text.is_valid else []
            first: dict[bytes, int] = {}
            numbers = np.fromiter(map(first.setdefault, words, count()), np.int64, len(words))
            runs = find_runs(numbers, powers, least)
            if runs:
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            found.append(runs)
            collapsed.append(b" ".join(words))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        columns = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3).T
        rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends), rows), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"]
        )

    return find


def find_repeated_passages(documents: DataFrame, powers: int = POWERS, least: int = LEAST_WORDS) -> DataFrame:
    """Every document's id with its ``runs`` and its ``collapsed`` text."""
    return documents.select("doc_id", run_finder(powers, least)(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")


def digest(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
