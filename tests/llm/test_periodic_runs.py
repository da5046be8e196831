import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rows import ODD_TEXTS, documents, prose
from tickflow.llm.periodic_runs import digest, find_repeated_passages, find_runs, lyndon_lengths


def _is_lyndon(word: list[int]) -> bool:
    return all(word < word[k:] for k in range(1, len(word)))


def _all_runs(words: list, powers: int, least: int) -> list[tuple[int, int, int]]:
    """Every period on its own: maximal stretches in which words one period apart are equal."""
    found = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, powers * period):
                found.setdefault((i, j + period - i), period)  # the smallest period comes first
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _random_words(rng: random.Random) -> list[int]:
    out: list[int] = []
    while len(out) < rng.randrange(1, 90):
        piece = [rng.randrange(4) for _ in range(rng.randrange(1, 9))]
        out += piece * rng.randrange(1, 8) + piece[: rng.randrange(len(piece))]
    return out


def test_lyndon_lengths_equal_the_definition():
    rng = random.Random(1)
    for _ in range(300):
        ranks = np.unique(_random_words(rng)[:40], return_inverse=True)[1].tolist()
        expected = [max(k for k in range(1, len(ranks) - i + 1) if _is_lyndon(ranks[i : i + k])) for i in range(len(ranks))]
        assert lyndon_lengths(ranks) == expected


@pytest.mark.parametrize("powers, least", [(4, 6), (3, 3), (5, 20)])
def test_runs_equal_a_search_of_every_period(powers, least):
    rng = random.Random(2)
    for _ in range(500):
        words = _random_words(rng)
        assert find_runs(np.array(words), powers, least) == _all_runs(words, powers, least)


def test_documents(spark):
    passage = prose(3, 700)
    texts = ODD_TEXTS + [" ".join(["one two three"] * 5), "a a a a a", "a a a a a a", "A a A a A a A a", f"{prose(1, 50)} {' '.join([passage] * 6)} {prose(2, 50)}"]
    rows = {r.doc_id: r for r in find_repeated_passages(documents(spark, texts)).collect()}
    for i, text in enumerate(texts[:-1]):
        words = (text or "").encode().split()
        expected = [] if len(words) > 1000 else _all_runs(words, 4, 6)
        if expected or len(words) <= 1000:
            assert [tuple(r) for r in rows[i].runs] == expected
    n = len(ODD_TEXTS)
    assert [rows[n + k].collapsed for k in range(4)] == ["one two three", "a a a a a", "a", "A a"]
    assert [tuple(r) for r in rows[n + 4].runs] == [(50, 4200, 700)]
    assert rows[n + 4].collapsed == f"{prose(1, 50)} {passage} {prose(2, 50)}"
    assert tuple(rows[ODD_TEXTS.index("xyzzy " * 2000)].runs[0]) == (0, 2000, 1)


def test_digest_reports_the_first_of_the_longest_runs(spark):
    texts = ["x " * 6 + "between " + "y " * 6, "no run here", None]
    one, two, three = digest(find_repeated_passages(documents(spark, texts))).orderBy("doc_id").collect()
    assert one[1:6] == (2, 0, 6, 1, 6000)
    assert two[1:6] == three[1:6] == (0, None, None, None, None)
    assert two.runs_sha256 == three.runs_sha256 == three.collapsed_sha256


def test_empty_table_and_other_columns(spark):
    assert find_repeated_passages(documents(spark, [])).count() == 0
    rows = documents(spark, ["word"]).withColumn("runs", F.lit(1)).withColumn("found", F.lit(1))
    assert find_repeated_passages(rows).collect()[0].collapsed == "word"
