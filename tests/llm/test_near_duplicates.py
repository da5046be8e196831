import random

import numpy as np
from pyspark.sql import functions as F

from rows import ODD_TEXTS, documents, prose
from tickflow.llm import near_duplicates
from tickflow.llm.near_duplicates import drop_near_duplicates, group_near_duplicates, likeliest_similarity, linked_groups, sketches


def shingle_set(text, size):
    words = [w for w in _words(text or "")]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def _words(text):
    import re

    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def brute_force(texts, size):
    """Least id each text is connected with, by comparing all pairs."""
    sets, least = [shingle_set(t, size) for t in texts], list(range(len(texts)))

    def top(i):
        while least[i] != i:
            i = least[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                least[b] = a
    return [top(i) for i in range(len(texts))], [len(s) for s in sets]


def altered(text, seed, changes):
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def family_texts():
    texts = list(ODD_TEXTS)
    for seed in range(25):
        base = prose(seed, random.Random(seed).choice([6, 12, 40, 120, 400]))
        texts += [base, base.upper(), base + " end"] + [altered(base, k, 1 + len(base.split()) // 60 * (k % 3)) for k in range(4)]
    chain = prose(99, 200).split()
    texts += [" ".join(chain[k : k + 100]) for k in range(0, 100, 5)]  # neighbours are linked, the ends only through others
    random.Random(0).shuffle(texts)
    return texts


def test_groups_equal_comparing_all_pairs(spark):
    texts = family_texts()
    for size in (4, 5):
        components, sizes = brute_force(texts, size)
        rows = group_near_duplicates(documents(spark, texts), size=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (sizes[i], components[i]) for i in range(len(texts))}


def test_a_large_family_is_searched_in_blocks(spark, monkeypatch):
    texts = family_texts()
    monkeypatch.setattr("tickflow.llm.near_duplicates.SHINGLES_PER_BLOCK", 300)
    components, _ = brute_force(texts, 5)
    rows = group_near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(components))


def test_rows_searched_grow_in_proportion_to_a_family(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 3000)
    verify, searched = near_duplicates._verify, []

    def counted(members, size, percent):
        searched.append(members.count())
        return verify(members, size, percent)

    monkeypatch.setattr(near_duplicates, "_verify", counted)
    base, rows = prose(7, 200), {}
    for n in (150, 300):
        searched.clear()
        groups = group_near_duplicates(documents(spark, [altered(base, k, 2) for k in range(n)])).collect()
        assert {r.component_id for r in groups} == {0}
        rows[n] = sum(searched)
    assert rows[300] < 3 * rows[150]


def test_one_of_each_group_stays_with_all_its_columns(spark):
    text = prose(1, 50)
    rows = documents(spark, [text, text, None, "", text + " more", prose(2, 50)]).withColumn("component_id", F.lit("mine")).withColumn("rep", F.lit(7))
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 5]


def test_null_and_repeated_ids_and_an_empty_table(spark):
    text, other = prose(1, 50), prose(2, 50)
    rows = [(None, text, None, None, None), (3, text, None, None, None), (3, other, None, None, None), (4, other, None, None, None), (5, other, None, None, None)]
    found = group_near_duplicates(spark.createDataFrame(rows, documents(spark, []).schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3), (3, 3), (3, 3), (4, 3), (5, 3)]
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids_are(spark):
    x, y, z = (prose(seed, 50) for seed in range(3))

    def kept(*rows):
        table = spark.createDataFrame([(doc_id, text, None, None, None) for doc_id, text in rows], documents(spark, []).schema)
        return sorted(((r.doc_id, r.text) for r in drop_near_duplicates(table).collect()), key=str)

    assert kept((3, x), (5, x), (5, y), (None, z), (None, z), (None, z + " end"), (None, None), (None, None))[:2] == [(3, x), (5, y)]
    assert len(kept((3, x), (5, x), (5, y), (None, z), (None, z), (None, z + " end"), (None, None), (None, None))) == 5
    assert kept((5, x), (5, x), (5, y), (None, y)) == sorted([(5, x), (5, y)], key=str)


def test_linked_groups_are_those_of_comparing_pairs():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 60, 40, dtype=np.uint64)
    sets = [np.unique(np.r_[base[: 40 - k], rng.integers(0, 1 << 60, k, dtype=np.uint64)]) for k in (0, 2, 4, 20, 30)]
    rows = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    group = linked_groups(np.concatenate(sets), rows, 80).tolist()
    assert group[0] == group[1] == group[2] and len(set(group)) == 3


def test_sketches_merge_and_estimate_similarity():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = hashes[:2000], hashes[500:2500]
    one, two, union = sketches(np.concatenate([a, b, hashes[:2500]]), np.array([0, 2000, 4000, 6500]))
    assert (np.maximum(one, two) == union).mean() > 0.99
    found = likeliest_similarity(one[None], two[None], np.array([2000]), np.array([2000]))[0]
    assert abs(found - 0.6) < 0.12
