"""Spelling variants: words one edit apart, each led to the common form it stands for.

Two words are near if one code point is inserted, deleted or replaced between them.
Such words share a first or a last half, so words are dealt out by both halves (of
the shorter word; the last half reads from the end). A part of the vocabulary that
shares a half is a smallest acceptor that begins in the state after that half. It is
composed with a transducer that makes one edit, and with the acceptor again; what the
composition accepts are the near pairs, found without comparing all words of a part.

Defined cases: a null or empty text has no words; words of any length count; counts
are over all rows, repeated ones too; among near words that are equally frequent
the first in code-point order is the form; words without a near word stay in
the result; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import cut_lineage

LETTERS = r"[a-zÀ-ÿ]"
WORDS_AT_ONCE = 200_000


def count_words(texts: DataFrame, least_letters: int = 6) -> DataFrame:
    """How often each word of at least ``least_letters`` letters occurs, as ``word`` and ``n``.

    A word is a longest run of ``[A-Za-z\\u00C0-\\u00FF]``, with A-Z lower-cased.
    Occurrences are added up within tasks before words are shuffled.
    """
    find = re.compile(f"{LETTERS}{{{least_letters},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.large_binary()):
                if text.is_valid:
                    counts.update(find(text.as_py().lower().decode()))
                if len(counts) >= WORDS_AT_ONCE:
                    yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest automaton that accepts sorted, different words, and numbers them in that order."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []  # by letter: next state, and the words before those it leads to
        self.final: list[bool] = []
        self._sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        path, last = [[False, []]], ""
        for word in words:
            shared = 0
            while shared < len(last) and shared < len(word) and last[shared] == word[shared]:
                shared += 1
            self._close(path, last, shared)
            path += [[False, []] for _ in word[shared:]]
            path[-1][0], last = True, word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list, last: str, depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], self._state(final, arcs)))

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        if key not in self._known:
            self._known[key], size, steps = len(self.arcs), int(final), {}
            for letter, state in arcs:
                steps[letter] = state, size
                size += self._sizes[state]
            self.arcs.append(steps), self.final.append(final), self._sizes.append(size)
        return self._known[key]


def _same_ends(a: Acceptor, b: Acceptor, waiting: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int]]:
    """Numbers of the words that end alike from pairs of states on."""
    while waiting:
        p, q, i, j = waiting.pop()
        if a.final[p] and b.final[q]:
            yield i, j
        others = b.arcs[q]
        for letter, (state, before) in a.arcs[p].items():
            if letter in others:
                waiting.append((state, others[letter][0], i + before, j + others[letter][1]))


def replaced(a: Acceptor) -> Iterator[tuple[int, int]]:
    """Numbers of all pairs of words that differ in one letter, each pair once."""
    edited, waiting = [], [(a.start, 0)]
    while waiting:
        p, i = waiting.pop()
        arcs = list(a.arcs[p].values())
        waiting += [(state, i + before) for state, before in arcs]
        edited += [(p2, q2, i + before, i + after) for k, (p2, before) in enumerate(arcs) for q2, after in arcs[k + 1 :]]
        yield from _same_ends(a, a, edited)


def inserted(a: Acceptor, b: Acceptor) -> Iterator[tuple[int, int]]:
    """Numbers of all pairs of which the word of ``b`` has one letter more than that of ``a``, each pair once."""
    edited, waiting = [], [(a.start, b.start, 0, 0)]
    while waiting:
        p, q, i, j = waiting.pop()
        mine = a.arcs[p]
        for letter, (state, before) in b.arcs[q].items():
            if letter in mine:
                waiting.append((mine[letter][0], state, i + mine[letter][1], j + before))
            if a.final[p] and b.final[state]:
                yield i, j + before
            for after, (next_state, further) in b.arcs[state].items():
                if after != letter and after in mine:  # in a row of equal letters, the last is the inserted one
                    edited.append((mine[after][0], next_state, i + mine[after][1], j + before + further))
        yield from _same_ends(a, b, edited)


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Every word with each of its near words and how often that occurs: ``word``, ``near``, ``near_n``.

    ``vocabulary`` has different words and their counts, ``word`` and ``n``.
    """
    length = F.length("word")
    parts = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).where("shorter > 0")
    parts = parts.select("n", "shorter", F.inline(F.array(
        F.struct(F.lit(False).alias("backward"), F.col("word").alias("turned"), F.expr("shorter div 2").alias("half")),
        F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("turned"), F.expr("shorter - shorter div 2").alias("half")),
    )))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("backward", "shorter", "half", "turned", "n"))))
        words, near, counts = [], [], []
        for (backward, shorter, half, _), part in groupby(rows, lambda r: (*r[:3], r[3][: r[2]])):
            short, long = [], []
            for *_, word, n in part:
                (short if len(word) == shorter else long).append((word, n))
            if not short or len(short) + len(long) < 2:
                continue
            one = Acceptor([word[half:] for word, _ in short])
            pairs = [(short[i], short[j]) for i, j in replaced(one)]
            if long:
                pairs += [(short[i], long[j]) for i, j in inserted(one, Acceptor([word[half:] for word, _ in long]))]
            for (x, x_n), (y, y_n) in pairs:
                if backward:
                    x, y = x[::-1], y[::-1]
                    if x[: shorter // 2] == y[: shorter // 2]:
                        continue  # they share the first half too, where they are found already
                words += x, y
                near += y, x
                counts += y_n, x_n
            if len(words) >= WORDS_AT_ONCE:
                yield pa.record_batch([pa.array(words), pa.array(near), pa.array(counts)], ["word", "near", "near_n"])
                words, near, counts = [], [], []
        yield pa.record_batch([pa.array(words, pa.string()), pa.array(near, pa.string()), pa.array(counts, pa.int64())], ["word", "near", "near_n"])

    dealt = parts.repartition("backward", "shorter", F.expr("left(turned, half)")).sortWithinPartitions("backward", "shorter", "turned")
    return dealt.mapInArrow(search, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word's forms end: in every turn a word skips to where its last stop leads.

    A form is several times as frequent as its word, so chains are short.
    """
    stops, moved = cut_lineage(forms.select("word", F.col("form").alias("root"))), 1
    while moved:
        onward = stops.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        joined = cut_lineage(stops.join(onward, "root", "left"))
        moved = joined.where("onward is not null").limit(1).count()
        stops = joined.select("word", F.coalesce("onward", "root").alias("root"))
    return stops


def group_variants(vocabulary: DataFrame, times: int = 5) -> DataFrame:
    """Every word with its ``form``, the end of its chain of forms (``root``), and counts.

    The form is the most frequent near word, if it occurs at least ``times`` as often.
    ``vocabulary`` has different words and their counts, ``word`` and ``n``.
    """
    best = near_pairs(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    leads = -F.col("best.n") >= times * F.col("n")
    found = cut_lineage(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.n")).alias("form_n"),
    ))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def find_variants(documents: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Groups the spelling variants among all words of the documents that are long and frequent enough."""
    return group_variants(cut_lineage(count_words(documents, least_letters).where(F.col("n") >= least_count)), times)
